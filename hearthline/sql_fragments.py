"""SQL fragments shared by the ``sql`` modules, which hold the DuckDB reference queries.

The reference queries are executable documentation: each defines an expected result without regard
to scale, and the tests compare the Spark job against it. They require a view for every input table.
"""

from __future__ import annotations

from hearthline.schema import MEASURES


def each_measure(template: str, separator: str = ", ") -> str:
    """Substitute each measure name for ``{m}`` in ``template`` and join the results."""
    return separator.join(template.replace("{m}", name) for name in MEASURES)


def rounded_mean(expr: str, scale: int = 2) -> str:
    """Build SQL for the exact mean, rounded once with ties away from zero.

    Avoids DuckDB's ``avg``, which returns a double.
    """
    total = f"sum({expr})"
    count = f"nullif(count({expr}), 0)"
    scaled_total = f"floor(abs({total}) * {2 * 10**scale})::HUGEINT"
    return f"(sign({total}) * (({scaled_total} + {count}) // (2 * {count})))::DOUBLE / {10**scale}"


def correlation(x: str, y: str) -> str:
    """Build SQL for Pearson correlation; null if either input is constant over non-null pairs."""
    non_null = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    has_variance = f"min({x}) {non_null} < max({x}) {non_null} AND min({y}) {non_null} < max({y}) {non_null}"
    return f"CASE WHEN {has_variance} THEN corr({x}, {y}) END"


def number(text: str) -> str:
    """Build SQL to parse a decimal; null unless ``text`` is a number below 1e12 in magnitude."""
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    decimal_expr = f"try_cast(trim({text}) AS DECIMAL(30,18))"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {decimal_expr} END"


def parse_timestamp(text: str) -> str:
    """Build SQL to parse an ISO timestamp, ignoring its time zone; null if invalid."""
    zone_pattern = r"(Z|[+-]\d\d(:?\d\d)?)"
    time_pattern = r"[ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?"
    return rf"""
        CASE WHEN regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d({time_pattern}{zone_pattern}?)?')
              AND {text} NOT LIKE '0000%'
             THEN try_cast({text}[:10] || regexp_replace({text}[11:], '{zone_pattern}$', '') AS TIMESTAMP)
        END"""


def validation_subquery(relation: str, payload_col: str = "payload") -> str:
    """Build a subquery that adds ``ts``, the measures, their text and a rejection ``reason``."""
    # DuckDB parses unquoted JSON numbers as doubles, so quote them to preserve precision.
    quoted_json = (
        r"""regexp_replace(doc, '(\w"\s*:\s*)(-?\d[-+.\deE]*)', '\1"\2"', 'g')"""
    )
    return rf"""(
        WITH stripped AS (
            SELECT *, regexp_replace(coalesce({payload_col}, ''), '^\s+|\s+$', '', 'g') AS body
            FROM {relation}
        ), objects AS (
            SELECT *, CASE WHEN body LIKE '{{%' AND json_valid(body) THEN body END AS doc
            FROM stripped
        ), members AS (
            SELECT *, list_reverse(json_keys(doc)) AS names,
                   list_reverse(json_extract_string({quoted_json}, '$.*')) AS texts
            FROM objects
        ), decoded AS (
            SELECT *, texts[list_position(names, 'timestamp')] AS ts_text,
                   {each_measure("texts[list_position(names, '{m}')] AS {m}_text")}
            FROM members
        ), parsed AS (
            SELECT *, {parse_timestamp("ts_text")} AS ts, {each_measure(number("{m}_text") + " AS {m}")}
            FROM decoded
        )
        SELECT *, CASE
            WHEN body = '' THEN 'blank'
            WHEN doc IS NULL THEN 'malformed'
            WHEN coalesce(ts_text, '') = '' THEN 'missing_key'
            WHEN {each_measure("coalesce({m}_text, '') = ''", " OR ")} THEN 'missing_value'
            WHEN {each_measure("{m} IS NULL", " OR ")} THEN 'not_numeric'
            WHEN ts IS NULL THEN 'bad_timestamp'
        END AS reason
        FROM parsed
    )"""


def last_valid_subquery(relation: str, payload_col: str, *order_cols: str) -> str:
    """Build a subquery that deduplicates to the latest valid record per home and timestamp."""
    order_by = ", ".join(f"{name} DESC" for name in order_cols)
    return f"""(
        SELECT * FROM {validation_subquery(relation, payload_col)}
        WHERE reason IS NULL
        QUALIFY row_number() OVER (PARTITION BY home_id, ts ORDER BY {order_by}) = 1
    )"""


def runs(relation: str, keys: str, label: str, max_gap: str) -> str:
    """Build a subquery that increments ``run_no`` on a label change or a gap over ``max_gap``."""
    return f"""(
        SELECT *, sum(starts_run) OVER (PARTITION BY {keys} ORDER BY ts) AS run_no
        FROM (
            SELECT *, CASE WHEN {label} = lag({label}) OVER series
                            AND ts <= lag(ts) OVER series + INTERVAL {max_gap}
                           THEN 0 ELSE 1 END AS starts_run
            FROM {relation}
            WINDOW series AS (PARTITION BY {keys} ORDER BY ts)
        )
    )"""


MEASURE_LIST = each_measure("{m}")
MEASURE_DOUBLES = each_measure("{m}::DOUBLE AS {m}")

IS_NIGHT = "hour(ts) BETWEEN 2 AND 6"
IS_READABLE = "len(string_split(file_path, '/')) = 2 AND ends_with(file_path, '.txt')"
QUARTER_HOUR = "time_bucket(INTERVAL 15 MINUTE, ts)"

MEASURE_VALUES = (
    f"(UNPIVOT sensor_readings ON {MEASURE_LIST} INTO NAME measure VALUE val)"
)
READABLE_LINES = f"(SELECT * FROM raw_lines WHERE {IS_READABLE})"

CSV_RECORDS = r"""(
    WITH lines AS (
        SELECT *, list_transform(
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda cell: CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        ) AS cells
        FROM source_lines
    ), headers AS (
        SELECT home_id, upload_id, min(line_no) AS header_no, arg_min(cells, line_no) AS header
        FROM lines GROUP BY ALL
    ), fields AS (
        SELECT home_id, upload_id, header_no, name, min(place) AS first_at, max(place) AS last_at
        FROM (
            SELECT *, unnest(header) AS name, generate_subscripts(header, 1) AS place FROM headers
        ) GROUP BY ALL
    )
    SELECT home_id, upload_id, line_no,
           map(list(name ORDER BY first_at), list(cells[last_at] ORDER BY first_at)) AS record
    FROM lines JOIN fields USING (home_id, upload_id)
    WHERE line_no > header_no AND line != ''
    GROUP BY home_id, upload_id, line_no
)"""
SOURCE_MESSAGES = f"(SELECT *, to_json(record)::VARCHAR AS payload FROM {CSV_RECORDS})"

VALIDATED_MESSAGES = validation_subquery("sensor_messages")
VALID_MESSAGES = f"(SELECT * FROM {VALIDATED_MESSAGES} WHERE reason IS NULL)"
CLEAN_MESSAGES = last_valid_subquery(
    "sensor_messages", "payload", "partition_no", "msg_offset"
)
CLEAN_RAW = last_valid_subquery(READABLE_LINES, "line", "file_path", "line_no")
CLEAN_SOURCE = last_valid_subquery(SOURCE_MESSAGES, "payload", "upload_id", "line_no")
