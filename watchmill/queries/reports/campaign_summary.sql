WITH campaigns AS (
    SELECT
        campaign_id,
        count(*) AS ad_opportunities,
        sum(impression)::BIGINT AS impressions,
        sum(click)::BIGINT AS clicks
    FROM clean_ads
    GROUP BY ALL
)
SELECT
    campaign_id,
    row_number() OVER (ORDER BY impressions DESC NULLS LAST, campaign_id) AS list_position,
    ad_opportunities, impressions, clicks,
    ((20000 * impressions + ad_opportunities) // (2 * ad_opportunities)) / 10000 AS ad_fill_rate,
    ((20000 * clicks + impressions) // nullif(2 * impressions, 0)) / 10000 AS ctr,
    round(impressions * 0.002, 2)::DECIMAL(20, 2) AS estimated_revenue_usd,
    2::DECIMAL(10, 2) AS assumed_cpm_usd
FROM campaigns
