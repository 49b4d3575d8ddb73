SELECT
    business_key AS user_id,
    CASE upper(cell['subscription_type'].core)
        WHEN 'FREE' THEN 'Free' WHEN 'BASIC' THEN 'Basic' WHEN 'PREMIUM' THEN 'Premium'
        WHEN 'FAMILY' THEN 'Family'
        ELSE coalesce(cell['subscription_type'].core, 'Unknown') END AS subscription_type,
    CASE upper(cell['region'].core)
        WHEN 'NORTH' THEN 'North' WHEN 'SOUTH' THEN 'South' WHEN 'EAST' THEN 'East'
        WHEN 'WEST' THEN 'West' WHEN 'CENTRAL' THEN 'Central'
        ELSE coalesce(cell['region'].core, 'Unknown') END AS region,
    CASE upper(cell['device'].core)
        WHEN 'MOBILE' THEN 'Mobile' WHEN 'TV' THEN 'TV' WHEN 'SMART TV' THEN 'Smart TV'
        WHEN 'TABLET' THEN 'Tablet' WHEN 'WEB' THEN 'Web'
        ELSE coalesce(cell['device'].core, 'Unknown') END AS device
FROM judged_lines
WHERE source = 'users' AND is_kept
