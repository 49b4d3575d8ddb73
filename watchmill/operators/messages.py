"""Parse and validate JSON messages from the view and ad topics.

Streamed values are stored as sent: the cleaning rules for file sources do not apply.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame

from watchmill.functions.parsing import to_decimal, to_number, to_utc_timestamp
from watchmill.functions.sql import literal
from watchmill.functions.text import trim_whitespace
from watchmill.operators.star import FACT_VIEW, Fact
from watchmill.toolkit.frames import union_all
from watchmill.toolkit.ranking import first_per_key
from watchmill.toolkit.sieve import BloomFilter

VIEW_TOPIC = "views"
IS_VIEW = f"topic = '{VIEW_TOPIC}'"
STREAM_SOURCE = "kafka_stream"

SHARED_FIELDS = ("user_id", "content_id", "timestamp")
VIEW_FIELDS = ("event_id", "event_type", "watch_seconds")
AD_FIELDS = ("ad_event_id", "campaign_id", "impression", "click")
NUMBER_FIELDS = ("watch_seconds", "impression", "click")
ID_FIELDS = ("user_id", "content_id", "campaign_id")

# Rejection reason for a well-formed message with valid foreign keys; null if its fields are valid.
FIELD_ERROR_EXPR = f"""
    CASE WHEN event_timestamp IS NULL THEN 'bad_timestamp'
         WHEN event_key IS NULL OR ({IS_VIEW} AND event_type IS NULL) THEN 'missing_field'
         WHEN has_bad_number THEN 'bad_number' END
"""

# Skips JSON string literals so that only an unquoted NaN matches.
BARE_NAN_PATTERN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'
# Random so that producers cannot spoof the end marker appended to each payload.
END_SENTINEL = uuid.uuid4().hex
STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def filter_for_fact(fact: Fact, messages: DataFrame) -> DataFrame:
    """Filter messages for the view or ad fact table. All non-view topics are treated as ads."""
    return messages.filter(IS_VIEW if fact == FACT_VIEW else f"NOT {IS_VIEW}")


def validate_messages(
    messages: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Add typed fields and a rejection ``reason``, which is null for valid messages.

    ``dimensions`` maps id columns to the user, title and (if there are ads) campaign tables. Their
    other columns are joined onto the matching messages. Only rejected messages keep their payload.
    """
    return judge_parsed(parse(messages), dimensions)


def judge_parsed(
    parsed_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Validate messages already processed by ``parse``. See ``validate_messages``."""
    for id_column, dimension_df in dimensions.items():
        parsed_df = parsed_df.join(
            dimension_df.selectExpr("*", f"true AS has_{id_column}"), id_column, "left"
        )
    has_campaign = "has_campaign_id" if "campaign_id" in dimensions else "false"
    reason_expr = f"""
        CASE WHEN is_malformed THEN 'malformed'
             WHEN (has_user_id AND has_content_id AND ({IS_VIEW} OR {has_campaign})) IS NOT TRUE
                 THEN 'unknown_reference'
             ELSE {FIELD_ERROR_EXPR} END
    """
    flag_columns = ", ".join(
        ["is_malformed", "has_bad_number", *(f"has_{name}" for name in dimensions)]
    )
    validated_df = parsed_df.selectExpr(
        f"* EXCEPT ({flag_columns})", f"{reason_expr} AS reason"
    )
    return validated_df.selectExpr(
        "* EXCEPT (payload)", "IF(reason IS NULL, NULL, payload) AS payload"
    )


def prune_payloads(
    parsed_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Null out payloads that ``judge_parsed`` is certain to drop, so its joins don't shuffle them.

    An id-only scan builds a Bloom filter of unknown ids. Possible matches keep their payload.
    """
    id_columns = [name for name in ID_FIELDS if name in dimensions]
    unknown_id_dfs = []
    for name in id_columns:
        message_ids = parsed_df.select(name).filter(f"{name} IS NOT NULL").distinct()
        dimension_ids = dimensions[name].select(name).hint("shuffle_hash")
        unknown_id_dfs.append(
            message_ids.join(dimension_ids, name, "left_anti").toDF("id")
        )
    has_campaign = "campaign_id IS NOT NULL" if "campaign_id" in dimensions else "false"
    is_valid = f"""
        NOT passes AND user_id IS NOT NULL AND content_id IS NOT NULL
        AND ({IS_VIEW} OR {has_campaign}) AND {FIELD_ERROR_EXPR} IS NULL
    """
    # Views have no campaign, so a Bloom filter false positive on null would match all of them.
    probe_exprs = (f"coalesce({name}, user_id)" for name in id_columns)
    flagged_df = BloomFilter.of(union_all(unknown_id_dfs)).mark(parsed_df, *probe_exprs)
    return flagged_df.selectExpr(
        "* EXCEPT (passes, payload)", f"IF({is_valid}, NULL, payload) AS payload"
    )


def filter_accepted(fact: Fact, validated_df: DataFrame) -> DataFrame:
    """Return a fact table's valid messages, with ``event_key`` aliased to its business key."""
    accepted_df = filter_for_fact(fact, validated_df).filter("reason IS NULL")
    return accepted_df.selectExpr(
        "*",
        f"event_key AS {fact.business_key}",
        f"{literal(STREAM_SOURCE)} AS source_file",
    )


def find_new_events(
    fact: Fact, validated_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return the first accepted message for each event not already in ``existing_df``.

    A semi-join first narrows the existing ids to those in the batch. This lets Spark broadcast a
    small batch to the fact table scan, whereas a plain anti-join would shuffle every existing id.
    """
    key = fact.business_key
    accepted_df = filter_accepted(fact, validated_df)
    duplicate_keys = existing_df.select(key).join(
        accepted_df.select(key), key, "left_semi"
    )
    return first_per_key(accepted_df, [key], "msg_no").join(
        duplicate_keys, key, "left_anti"
    )


def parse(messages: DataFrame) -> DataFrame:
    """Add the typed fields of both topics; missing or unparseable fields are null."""
    is_single_object = (
        f"size(objects) = 2 AND get(objects, 1).user_id = '{END_SENTINEL}'"
    )
    extracted_df = (
        messages.selectExpr("*", f"{_parse_json_objects('payload')} AS objects")
        .selectExpr(
            "* EXCEPT (objects)",
            f"IF({is_single_object}, get(objects, 0), NULL) AS sent",
        )
        .selectExpr(
            "* EXCEPT (sent)",
            "sent IS NULL AS is_malformed",
            f"IF({IS_VIEW}, sent.event_id, sent.ad_event_id) AS event_key",
            "sent.user_id",
            "sent.content_id",
            "sent.campaign_id",
            "sent.event_type",
            f"{to_utc_timestamp('sent.timestamp')} AS sent_at",
            *(
                f"{trim_whitespace(f'sent.{name}')} AS sent_{name}"
                for name in NUMBER_FIELDS
            ),
        )
    )
    typed_df = extracted_df.selectExpr(
        "* EXCEPT (sent_at)",
        "IF(year(sent_at) BETWEEN 1 AND 9999, sent_at, NULL) AS event_timestamp",
        f"{to_decimal('sent_watch_seconds')} AS watch_seconds",
        f"{_parse_binary_flag('sent_impression')} AS impression",
        f"{_parse_binary_flag('sent_click')} AS click",
    )
    invalid_seconds, invalid_impression, invalid_click = (
        f"sent_{name} IS NOT NULL AND {name} IS NULL" for name in NUMBER_FIELDS
    )
    return typed_df.selectExpr(
        f"* EXCEPT ({', '.join(f'sent_{name}' for name in NUMBER_FIELDS)})",
        f"IF({IS_VIEW}, {invalid_seconds}, {invalid_impression} OR {invalid_click}) AS has_bad_number",
    )


def _parse_binary_flag(column: str) -> str:
    return f"try_element_at(map(0D, 0, 1D, 1), {to_number(column)})"


def _parse_json_objects(payload: str) -> str:
    """Build an expression that parses a payload into an array of objects ending in a sentinel.

    Fields are read as strings, and an unquoted NaN becomes null. Spark's parser ignores anything
    after the first JSON value, so the payload is wrapped in an array to force a full parse.
    """
    without_nan = f"regexp_replace({payload}, {literal(BARE_NAN_PATTERN)}, '$1null')"
    json_expr = f"IF(contains({payload}, 'NaN'), {without_nan}, {payload})"
    fields = ", ".join(
        f"{name}: STRING" for name in SHARED_FIELDS + VIEW_FIELDS + AD_FIELDS
    )
    sentinel_suffix = literal(f',{{"user_id": "{END_SENTINEL}"}}]')
    return f"from_json(concat('[', {json_expr}, {sentinel_suffix}), 'ARRAY<STRUCT<{fields}>>', {STRICT_JSON_OPTIONS})"
