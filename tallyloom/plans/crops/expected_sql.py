"""Reference DuckDB SQL that computes the expected results of the crop yield queries from the input tables.

Fitted coefficients, trees and estimates have no reference SQL; the tests check them against NumPy and expected bounds.
"""

_NUMERIC_COLUMNS = [
    "year",
    "hg_ha_yield",
    "average_rain_fall_mm_per_year",
    "pesticides_tonnes",
    "avg_temp",
]
_COLUMN_TYPES = dict(
    zip(
        ["area", "item", *_NUMERIC_COLUMNS],
        ["string", "string", "int", "bigint"] + ["double"] * 3,
    )
)
_VALUE_COLUMNS = ", ".join(_COLUMN_TYPES)

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_SPLIT_LINES = f"""
    SELECT *, CASE WHEN regexp_full_match(line || ',', '(?:(?:{_FIELD_PATTERN}),){{8}}') THEN
        [CASE WHEN text NOT IN ('', 'NA', 'NaN') THEN text END
         FOR text IN [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
                      FOR field IN regexp_extract_all(line || ',', '({_FIELD_PATTERN}),', 1)]] END AS fields
    FROM crop_csv_lines WHERE line <> '' AND NOT starts_with(line, ',Area,Item,')"""


def _parse_number_sql(position: int, pattern: str, data_type: str) -> str:
    cast_expr = f"TRY_CAST(fields[{position}] AS {data_type})"
    return f"CASE WHEN regexp_full_match(fields[{position}], '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


_PARSED_LINES = f"""
    SELECT *, fields[2] AS area, fields[3] AS item,
           {_parse_number_sql(4, _INTEGER_PATTERN, "INTEGER")} AS year,
           {_parse_number_sql(5, _INTEGER_PATTERN, "BIGINT")} AS hg_ha_yield,
           {_parse_number_sql(6, _DECIMAL_PATTERN, "DOUBLE")} AS average_rain_fall_mm_per_year,
           {_parse_number_sql(7, _DECIMAL_PATTERN, "DOUBLE")} AS pesticides_tonnes,
           {_parse_number_sql(8, _DECIMAL_PATTERN, "DOUBLE")} AS avg_temp
    FROM ({_SPLIT_LINES})"""

_CAST_FAILURE_CASES = " ".join(
    f"WHEN fields[{position}] IS NOT NULL AND {name} IS NULL THEN '{name}'"
    for position, name in enumerate(_NUMERIC_COLUMNS, 4)
)

ACCEPTED_LINES = f"""
    SELECT line_id, file_name, {_VALUE_COLUMNS} FROM ({_PARSED_LINES})
    WHERE fields IS NOT NULL AND CASE {_CAST_FAILURE_CASES} END IS NULL"""

REJECTED_LINES = f"""
    SELECT line_id, file_name, line, if(fields IS NULL, 'shape', 'type') AS reason,
           CASE {_CAST_FAILURE_CASES} END AS column_name
    FROM ({_PARSED_LINES}) WHERE fields IS NULL OR column_name IS NOT NULL"""

INFERRED_TYPES = f"""
    SELECT file_name, column_no::INTEGER AS column_no, count(text) AS value_count,
           CASE WHEN value_count = 0 THEN NULL
                WHEN count(TRY_CAST(text AS BIGINT)) = value_count
                     AND bool_and(regexp_full_match(text, '{_INTEGER_PATTERN}')) THEN 'bigint'
                WHEN bool_and(regexp_full_match(text, '{_DECIMAL_PATTERN}')) THEN 'double'
                ELSE 'string' END AS inferred_type
    FROM (SELECT file_name, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS text FROM ({_SPLIT_LINES}))
    GROUP BY file_name, column_no"""

# Detect NaN by casting to a string, because DuckDB may evaluate ``isnan`` from Parquet statistics, which omit NaN.
_NAN_TO_NULL_COLUMNS = ", ".join(
    f"CASE WHEN {name}::VARCHAR NOT LIKE '%nan' THEN {name} END AS {name}"
    for name in _NUMERIC_COLUMNS
)

_OBSERVATIONS = f"SELECT row_id, area, item, {_NAN_TO_NULL_COLUMNS} FROM crop_yield"

DISTINCT_OBSERVATIONS = f"SELECT min(row_id) AS row_id, {_VALUE_COLUMNS} FROM ({_OBSERVATIONS}) GROUP BY {_VALUE_COLUMNS}"

FIRST_OBSERVATIONS = f"""
    SELECT (row_number() OVER (ORDER BY row_id))::INTEGER AS row_no, {_VALUE_COLUMNS}
    FROM ({_OBSERVATIONS}) ORDER BY row_id LIMIT 5"""

COLUMN_INFO = f"WITH observations AS ({_OBSERVATIONS}) " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS column_no, '{data_type}' AS data_type,
               count({name}) AS non_null_count, count(*) - count({name}) AS null_count FROM observations"""
    for position, (name, data_type) in enumerate(_COLUMN_TYPES.items(), 1)
)

DISTINCT_COUNTS = f"WITH observations AS ({_OBSERVATIONS}) " + " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(DISTINCT {name}) AS distinct_count FROM observations"
    for name in _COLUMN_TYPES
)

DUPLICATE_COUNT = f"""
    SELECT rows_before, rows_before - rows_after AS duplicate_rows, rows_after, 7 AS column_count
    FROM (SELECT (SELECT count(*) FROM crop_yield) AS rows_before,
                 (SELECT count(*) FROM ({DISTINCT_OBSERVATIONS})) AS rows_after)"""

STATISTICS = f"WITH observations AS ({DISTINCT_OBSERVATIONS}) " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std,
               min(x) AS min_value, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
               quantile_cont(x, 0.75) AS q75, max(x) AS max_value
        FROM (SELECT {name}::DOUBLE AS x FROM observations)"""
    for name in _NUMERIC_COLUMNS
)

PROFILE = f"""
    WITH distinct_observations AS ({DISTINCT_OBSERVATIONS}), statistics AS ({STATISTICS})
    SELECT * EXCLUDE (value_count)
    FROM (WITH crop_yield AS (FROM distinct_observations)
          FROM ({COLUMN_INFO}) JOIN ({DISTINCT_COUNTS}) USING (column_name))
    LEFT JOIN statistics USING (column_name)"""

CORRELATIONS = f"WITH observations AS ({DISTINCT_OBSERVATIONS}) " + " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
               CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
        FROM observations WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a in _NUMERIC_COLUMNS
    for b in _NUMERIC_COLUMNS
)

ITEM_COUNTS = f"""
    SELECT item, count(*) AS row_count, rank() OVER (ORDER BY count(*) DESC) AS sort_rank
    FROM ({DISTINCT_OBSERVATIONS}) WHERE item IS NOT NULL GROUP BY item"""

_YIELD_TOTALS_TEMPLATE = f"""
    SELECT {{category}}, row_number() OVER (ORDER BY min(row_id)) AS appearance_no, count(*) AS row_count,
           TRY_CAST(coalesce(sum(hg_ha_yield), 0) AS BIGINT) AS total_yield
    FROM ({DISTINCT_OBSERVATIONS}) WHERE {{category}} IS NOT NULL GROUP BY {{category}}"""

AREA_TOTALS = _YIELD_TOTALS_TEMPLATE.format(category="area")

ITEM_TOTALS = _YIELD_TOTALS_TEMPLATE.format(category="item")

CATEGORY_TOTALS = f"""
    SELECT category, value, count(*) AS row_count, TRY_CAST(coalesce(sum(hg_ha_yield), 0) AS BIGINT) AS total,
           avg(hg_ha_yield) AS mean
    FROM (UNPIVOT ({DISTINCT_OBSERVATIONS}) ON area, item INTO NAME category VALUE value)
    GROUP BY category, value"""

SPLIT_EXAMPLES = f"""
    SELECT row_id, if(md5('0:' || row_id) < '33333333', 'test', 'train') AS split, year,
           average_rain_fall_mm_per_year, pesticides_tonnes, avg_temp, area, item, hg_ha_yield
    FROM ({DISTINCT_OBSERVATIONS})
    WHERE COLUMNS(*) IS NOT NULL
      AND isfinite(average_rain_fall_mm_per_year) AND isfinite(pesticides_tonnes) AND isfinite(avg_temp)"""


def _scale_sql(name: str) -> str:
    return f"(SELECT if(min({name}) = max({name}), 1, stddev_pop({name})) FROM train)"


def _standardize_sql(name: str) -> str:
    return f"({name} - (SELECT avg({name}) FROM train)) / {_scale_sql(name)}"


_ENCODED_CTES = f"""
    WITH examples AS ({SPLIT_EXAMPLES}),
    train AS (SELECT * FROM examples WHERE split = 'train'),
    areas AS (SELECT area, row_number() OVER (ORDER BY area) - 1 AS slot FROM train GROUP BY area),
    items AS (SELECT item, row_number() OVER (ORDER BY item) - 1 AS slot FROM train GROUP BY item),
    encoded AS (
        SELECT examples.*, {_standardize_sql("year")} AS year_z,
               {_standardize_sql("average_rain_fall_mm_per_year")} AS rain_z,
               {_standardize_sql("pesticides_tonnes")} AS pesticides_z, {_standardize_sql("avg_temp")} AS temp_z,
               areas.slot::INTEGER AS area_slot, (SELECT coalesce(max(slot), 0)::INTEGER FROM areas) AS area_width,
               items.slot::INTEGER AS item_slot, (SELECT coalesce(max(slot), 0)::INTEGER FROM items) AS item_width
        FROM examples LEFT JOIN areas USING (area) LEFT JOIN items USING (item))"""

STANDARDIZED = f"{_ENCODED_CTES} SELECT row_id, split, year_z, rain_z, pesticides_z, temp_z FROM encoded"

CATEGORY_INDICES = f"{_ENCODED_CTES} SELECT row_id, split, area_slot, area_width, item_slot, item_width FROM encoded"

FEATURE_VECTORS = f"""{_ENCODED_CTES}
    SELECT row_id, split,
           CASE WHEN area_slot IS NOT NULL AND item_slot IS NOT NULL THEN
               [year_z, rain_z, pesticides_z, temp_z]
               || [(slot = area_slot)::DOUBLE FOR slot IN generate_series(1, area_width)]
               || [(slot = item_slot)::DOUBLE FOR slot IN generate_series(1, item_width)] END AS features,
           hg_ha_yield
    FROM encoded"""

_NUMERIC_SQUARED_DISTANCE = " + ".join(
    f"pow((known.{name}::DOUBLE - asked.{name}) / {_scale_sql(name)}, 2)"
    for name in _NUMERIC_COLUMNS
    if name != "hg_ha_yield"
)

_CATEGORICAL_SQUARED_DISTANCE = " + ".join(
    f"if(known.{index_col} = asked.{index_col}, 0, sign(known.{index_col}) + sign(asked.{index_col}))"
    for index_col in ("area_slot", "item_slot")
)

NEAREST_NEIGHBOURS = f"""{_ENCODED_CTES},
    nearest AS (
        SELECT asked.row_id, asked.hg_ha_yield, known.row_id AS neighbour_id, known.hg_ha_yield AS label
        FROM encoded AS asked JOIN encoded AS known ON asked.split = 'test' AND known.split = 'train'
        WHERE asked.area_slot IS NOT NULL AND asked.item_slot IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY asked.row_id ORDER BY {_NUMERIC_SQUARED_DISTANCE} + ({_CATEGORICAL_SQUARED_DISTANCE}), known.row_id) <= 5)
    SELECT row_id, hg_ha_yield, list(neighbour_id ORDER BY neighbour_id) AS neighbour_ids,
           avg(label) AS predicted
    FROM nearest GROUP BY row_id, hg_ha_yield"""
