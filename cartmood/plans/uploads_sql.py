"""DuckDB SQL for the upload jobs."""

from cartmood.plans.basetables_sql import BASETABLE_TRAINING
from cartmood.plans.preparation_sql import THREE_WAY_SENTIMENT, parse_timestamp_sql
from cartmood.sources.schemas import SHOP_TABLES

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_SQL_TYPES = {
    "string": "VARCHAR",
    "int": "INT",
    "double": "DOUBLE",
    "timestamp_ntz": "TIMESTAMP",
}

_REQUIRED_COLUMNS = (
    "FROM (VALUES {}) AS required(target_table, place, column_name, type)".format(
        ", ".join(
            f"('{table}', {index}, '{field.name}', '{field.dataType.simpleString()}')"
            for table, schema in SHOP_TABLES.items()
            for index, field in enumerate(schema)
        )
    )
)

_IMPORT_CTES = rf"""
WITH required AS ({_REQUIRED_COLUMNS}),
files AS (
    SELECT upload_id, target_table, received_at,
           regexp_split_to_array(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '\r?\n') AS texts
    FROM csv_uploads
), lines AS (
    SELECT *,
           CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN [
               nullif(if(field LIKE '"%', replace(field[2:-3], '""', '"'), field[:-2]), '')
               FOR field IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},')
           ] END AS fields
    FROM (SELECT upload_id, generate_subscripts(texts, 1)::INT AS line_no,
                 unnest(texts) AS line_text FROM files)
), names AS (
    SELECT *, translate(header_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                  AS column_name
    FROM (SELECT upload_id, generate_subscripts(fields, 1)::INT AS position,
                 unnest(fields) AS header_text FROM lines WHERE line_no = 1)
    WHERE header_text IS NOT NULL
), data_lines AS (
    SELECT line.*, coalesce(len(line.fields) = len(header.fields), false) AS fits_header
    FROM lines line JOIN lines header USING (upload_id)
    WHERE header.line_no = 1 AND line.line_no > 1 AND line.line_text <> ''
), expected AS (
    SELECT upload_id, column_name, place, type FROM files JOIN required USING (target_table)
), problems AS (
    SELECT upload_id, column_name,
           CASE WHEN count(place) = 0 THEN 'extra'
                WHEN count(position) = 0 THEN 'missing'
                WHEN count(position) > 1 THEN 'doubled' END AS problem
    FROM expected FULL JOIN names USING (upload_id, column_name)
    WHERE upload_id IN (SELECT upload_id FROM expected)
    GROUP BY ALL
    HAVING problem IS NOT NULL
    UNION ALL
    SELECT upload_id, '*', 'unknown_table' FROM files ANTI JOIN required USING (target_table)
), accepted AS (
    FROM files ANTI JOIN (FROM problems WHERE problem <> 'extra') USING (upload_id)
), cells AS (
    SELECT *,
           regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL
               AS is_bigint,
           is_bigint AND try_cast(text AS INT) IS NOT NULL AS is_int,
           regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AS is_double,
           {parse_timestamp_sql("text")} IS NOT NULL AS is_timestamp
    FROM (SELECT upload_id, line_no, generate_subscripts(fields, 1)::INT AS position,
                 unnest(fields) AS text FROM data_lines WHERE fits_header)
), type_faults AS (
    SELECT upload_id, line_no, arg_min(column_name, place) AS column_name
    FROM cells JOIN names USING (upload_id, position) JOIN expected USING (upload_id, column_name)
    WHERE text IS NOT NULL
      AND NOT CASE type WHEN 'int' THEN is_int WHEN 'double' THEN is_double
                        WHEN 'timestamp_ntz' THEN is_timestamp ELSE true END
    GROUP BY ALL
), judged AS (
    SELECT upload_id, target_table, line_no, column_name, line_text,
           CASE WHEN fields IS NULL THEN 'quoting'
                WHEN NOT fits_header THEN 'field_count'
                WHEN column_name IS NOT NULL THEN 'type' END AS reason
    FROM data_lines JOIN accepted USING (upload_id) LEFT JOIN type_faults USING (upload_id, line_no)
), good_cells AS (
    SELECT upload_id, target_table, line_no, names.column_name, text
    FROM judged JOIN cells USING (upload_id, line_no) JOIN names USING (upload_id, position)
    WHERE reason IS NULL
)
"""


def _valid_rows_sql(table: str) -> str:
    select_list = ", ".join(
        f"(any_value(text) FILTER (column_name = '{field.name}'))"
        f"::{_SQL_TYPES[field.dataType.simpleString()]} AS {field.name}"
        for field in SHOP_TABLES[table]
    )
    return f"""
    SELECT upload_id, line_no, {select_list} FROM good_cells WHERE target_table = '{table}' GROUP BY ALL
    """


SCAN_CSV_STRINGS = (
    f"{_IMPORT_CTES} SELECT upload_id, line_no, fields, fits_header FROM data_lines"
)

CHECK_REQUIRED_COLUMNS = f"{_IMPORT_CTES} SELECT * FROM problems"

CSV_BAD_RECORDS = f"""{_IMPORT_CTES}
SELECT upload_id, line_no, reason, column_name, line_text FROM judged WHERE reason IS NOT NULL
"""

INFER_CSV_TYPES = f"""{_IMPORT_CTES}
SELECT upload_id, position, header_text AS column_name,
       CASE WHEN bool_and(is_int) THEN 'int'
            WHEN bool_and(is_bigint) THEN 'bigint'
            WHEN bool_and(is_double) THEN 'double'
            WHEN bool_and(is_timestamp) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(text) AS value_count
FROM names LEFT JOIN (FROM cells WHERE text IS NOT NULL) USING (upload_id, position)
GROUP BY upload_id, position, header_text
"""

IMPORT_UPLOADS = f"""{_IMPORT_CTES}
SELECT upload_id, files.target_table,
       upload_id IN (SELECT upload_id FROM accepted) AS accepted,
       count(data_lines.line_no) AS data_lines,
       count(judged.line_no) - count(reason) AS good_rows,
       count(reason) AS bad_rows
FROM files LEFT JOIN data_lines USING (upload_id) LEFT JOIN judged USING (upload_id, line_no)
GROUP BY upload_id, files.target_table
"""

_IMPORTED_TABLES = ", ".join(
    f"{table} AS (SELECT * EXCLUDE (upload_id, line_no) FROM ({_valid_rows_sql(table)}))"
    for table in SHOP_TABLES
)

BASETABLE_FROM_UPLOADS = (
    f"{_IMPORT_CTES}, {_IMPORTED_TABLES} SELECT * FROM ({BASETABLE_TRAINING})"
)

ANALYZE_REVIEW_UPLOADS = f"""{_IMPORT_CTES}
SELECT upload_id, line_no, review_id, order_id, review_score, review_text,
       {THREE_WAY_SENTIMENT} AS sentiment
FROM ({_valid_rows_sql("order_reviews")})
"""
