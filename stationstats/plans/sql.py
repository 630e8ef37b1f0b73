"""Building blocks for the DuckDB statements that state what each query returns.

The statements run over views named after the tables (``obs_lines``,
``daily_obs``, ``station_summaries``). They are independent restatements of
the rules, used by the tests to check the Spark plans.
"""

from __future__ import annotations

# Strip U+0000..U+0020 from both ends of a text value.
TRIM_PATTERN = r"'^[\x00-\x20]+|[\x00-\x20]+$'"


def trimmed(expr: str) -> str:
    return f"regexp_replace({expr}, {TRIM_PATTERN}, '', 'g')"


# Temperature readings of the typed feed: obs_id, station_id, year, element, value.
FEED_READINGS_CTE = f"""readings AS (
    SELECT obs_id, {trimmed('station_id')} AS station_id, file_year AS year,
           {trimmed('element')} AS element, value
    FROM daily_obs
    WHERE station_id IS NOT NULL AND value IS NOT NULL AND {trimmed('element')} IN ('TMIN', 'TMAX')
)"""

# Parsed lines: line_id, path, line_no, line, n_fields, station_id, element,
# value_text, value, year, malformed.
PARSED_LINES_CTE = f"""split_lines AS (
    SELECT line_id, path, line_no, line, string_split(rtrim(line, ','), ',') AS f FROM obs_lines
), parts AS (
    SELECT line_id, path, line_no, line, len(f) AS n_fields,
           {trimmed('f[1]')} AS station_id, {trimmed('f[3]')} AS element, {trimmed('f[4]')} AS value_text,
           regexp_extract(path, '[^/]*$') AS base_name
    FROM split_lines
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(value_text, '[+-]?[0-9]+') THEN TRY_CAST(value_text AS BIGINT) END AS value,
           CAST(substr(base_name, 1, 4) AS INTEGER) AS year,
           (n_fields < 3 OR (coalesce(element IN ('TMIN', 'TMAX'), false)
             AND NOT coalesce(regexp_full_match(value_text, '[+-]?[0-9]+')
                              AND TRY_CAST(value_text AS BIGINT) IS NOT NULL, false))) AS malformed
    FROM parts
)"""

# Summaries counted once per summary_id.
DISTINCT_SUMMARIES_CTE = """stored AS (
    SELECT DISTINCT ON (summary_id) station_id, year, tmin_sum, tmin_count, tmax_sum, tmax_count
    FROM station_summaries
)"""


def summary_columns(element_col: str = "element", value_col: str = "value") -> str:
    return ",\n           ".join(
        [
            f"CAST(coalesce(sum({value_col}) FILTER (WHERE {element_col} = 'TMIN'), 0) AS BIGINT) AS tmin_sum",
            f"count({value_col}) FILTER (WHERE {element_col} = 'TMIN') AS tmin_count",
            f"CAST(coalesce(sum({value_col}) FILTER (WHERE {element_col} = 'TMAX'), 0) AS BIGINT) AS tmax_sum",
            f"count({value_col}) FILTER (WHERE {element_col} = 'TMAX') AS tmax_count",
        ]
    )


def summed_columns() -> str:
    return ", ".join(f"CAST(sum({m}) AS BIGINT) AS {m}" for m in ("tmin_sum", "tmin_count", "tmax_sum", "tmax_count"))


def exact_means() -> str:
    return (
        "CAST(tmin_sum AS DOUBLE) / nullif(tmin_count, 0) AS mean_tmin, "
        "CAST(tmax_sum AS DOUBLE) / nullif(tmax_count, 0) AS mean_tmax"
    )


def truncated_means() -> str:
    return (
        "CAST(tmin_sum // nullif(tmin_count, 0) AS DOUBLE) AS mean_tmin, "
        "CAST(tmax_sum // nullif(tmax_count, 0) AS DOUBLE) AS mean_tmax"
    )


def java_double(x: str, missing: str = "'NaN'") -> str:
    """SQL text of ``x`` as ``java.lang.Double.toString`` prints it.

    DuckDB prints the shortest round-trip digits but in its own layout; this
    takes the digits and decimal exponent from that text and lays them out as
    Java does: plain from 1e-3 up to 1e7, otherwise ``d.dddE<exp>``.
    """
    a = f"CAST(abs({x}) AS VARCHAR)"
    mantissa = f"split_part({a}, 'e', 1)"
    int_part = f"split_part({mantissa}, '.', 1)"
    frac_part = f"split_part({mantissa}, '.', 2)"
    digits = (
        f"(CASE WHEN {int_part} = '0' THEN rtrim(ltrim({frac_part}, '0'), '0') "
        f"ELSE rtrim({int_part} || {frac_part}, '0') END)"
    )
    exponent = (
        f"CAST(CASE WHEN contains({a}, 'e') THEN CAST(split_part({a}, 'e', 2) AS INTEGER) "
        f"WHEN {int_part} = '0' THEN -(length({frac_part}) - length(ltrim({frac_part}, '0')) + 1) "
        f"ELSE length({int_part}) - 1 END AS INTEGER)"
    )
    rest = f"coalesce(nullif(substr({digits}, {exponent} + 2), ''), '0')"
    plain = (
        f"(CASE WHEN {exponent} >= 0 THEN rpad(substr({digits}, 1, {exponent} + 1), {exponent} + 1, '0') || '.' || {rest} "
        f"ELSE '0.' || repeat('0', -{exponent} - 1) || {digits} END)"
    )
    scientific = (
        f"(substr({digits}, 1, 1) || '.' || coalesce(nullif(substr({digits}, 2), ''), '0') "
        f"|| 'E' || CAST({exponent} AS VARCHAR))"
    )
    sign = f"(CASE WHEN {x} < 0 THEN '-' ELSE '' END)"
    return (
        f"(CASE WHEN {x} IS NULL THEN {missing} WHEN {x} = 0 THEN '0.0' "
        f"WHEN abs({x}) >= 1e-3 AND abs({x}) < 1e7 THEN {sign} || {plain} "
        f"ELSE {sign} || {scientific} END)"
    )


def means_line(station: str = "station_id") -> str:
    return f"{station} || ',' || {java_double('mean_tmin')} || ',' || {java_double('mean_tmax')}"


def series_line_select(yearly: str, last_missing: str) -> str:
    """Select ``station_id, line`` from a relation of truncated yearly means."""
    return f"""SELECT station_id,
       station_id || ',[' || string_agg(
           '(' || CAST(year AS VARCHAR) || ',' ||
           (CASE WHEN mean_tmin IS NULL THEN (CASE WHEN is_last THEN '{last_missing}' ELSE 'NULL' END)
                 ELSE {java_double('mean_tmin')} END) || ',' ||
           (CASE WHEN mean_tmax IS NULL THEN (CASE WHEN is_last THEN '{last_missing}' ELSE 'NULL' END)
                 ELSE {java_double('mean_tmax')} END) || ')', ',' ORDER BY year) || ']' AS line
FROM (SELECT *, year = max(year) OVER (PARTITION BY station_id) AS is_last FROM {yearly})
GROUP BY station_id"""


def series_list_select(yearly: str) -> str:
    return f"""SELECT station_id,
       list(struct_pack(year := year, mean_tmin := mean_tmin, mean_tmax := mean_tmax) ORDER BY year) AS series
FROM {yearly} GROUP BY station_id"""
