"""Reference DuckDB SQL over the input tables, defining the expected results of the property sales queries."""

_COLUMNS = """unique_id, parcel_id, property_address, sale_date, sale_price, legal_reference, sold_as_vacant,
              owner_address"""

_DUPLICATE_KEY = "parcel_id, property_address, sale_price, sale_date, legal_reference"

_FILLED_SALES_TEMPLATE = """
    SELECT * REPLACE (sale_date::DATE AS sale_date, coalesce(property_address, donor) AS property_address),
           property_address IS NULL AND donor IS NOT NULL AS was_filled,
           sale_date <> date_trunc('day', sale_date) AS had_time
    FROM (SELECT *, min(property_address) FILTER (parcel_id IS NOT NULL) OVER (PARTITION BY parcel_id) AS donor
          FROM {sales})"""

_FILLED_HOUSING = _FILLED_SALES_TEMPLATE.format(sales="housing")

_PROPERTY_SPLIT_COLUMNS = """
    string_split(property_address, ',')[1] AS property_split_address,
    CASE WHEN contains(property_address, ',')
         THEN substr(property_address, strpos(property_address, ',') + 1) END AS property_split_city"""

_OWNER_ADDRESS_TOKENS = """(CASE WHEN len(regexp_extract_all(owner_address, '[,.]')) < 4
                         THEN string_split(replace(owner_address, '.', ','), ',') END)"""

_OWNER_SPLIT_COLUMNS = f"""
    nullif({_OWNER_ADDRESS_TOKENS}[-3], '') AS owner_split_address,
    nullif({_OWNER_ADDRESS_TOKENS}[-2], '') AS owner_split_city,
    nullif({_OWNER_ADDRESS_TOKENS}[-1], '') AS owner_split_state"""

_NORMALIZED_VACANT_FLAG = "upper(rtrim(sold_as_vacant, ' '))"

_RECODED_VACANT_FLAG = f"CASE {_NORMALIZED_VACANT_FLAG} WHEN 'Y' THEN 'Yes' WHEN 'N' THEN 'No' ELSE sold_as_vacant END"

_CLEAN_SALES_TEMPLATE = f"""
    SELECT unique_id, parcel_id, property_address, sale_date, sale_price, legal_reference,
           {_RECODED_VACANT_FLAG} AS sold_as_vacant, owner_address, {_PROPERTY_SPLIT_COLUMNS}, {_OWNER_SPLIT_COLUMNS}
    FROM ({_FILLED_SALES_TEMPLATE}) QUALIFY unique_id = min(unique_id) OVER (PARTITION BY {_DUPLICATE_KEY})"""

PREVIEW = f"SELECT {_COLUMNS} FROM housing ORDER BY unique_id LIMIT 1000"

SALE_DATES = (
    "SELECT unique_id, sale_date, sale_date::DATE AS sale_date_converted FROM housing"
)

MISSING_ADDRESSES = f"SELECT {_COLUMNS} FROM housing WHERE property_address IS NULL"

ADDRESS_CANDIDATES = """
    SELECT sale.unique_id, parcel_id, peer.property_address AS peer_address, count(*) AS peer_count
    FROM housing AS sale JOIN housing AS peer USING (parcel_id)
    WHERE sale.property_address IS NULL AND peer.unique_id <> sale.unique_id GROUP BY ALL"""

FILLED_ADDRESSES = f"SELECT unique_id, parcel_id, property_address, was_filled FROM ({_FILLED_HOUSING})"

SPLIT_PROPERTY = f"""
    SELECT unique_id, strpos(property_address, ',')::INTEGER AS comma_position,
           length(rtrim(property_address, ' '))::INTEGER AS address_length,
           left(property_address, comma_position) AS address_with_comma, {_PROPERTY_SPLIT_COLUMNS}
    FROM housing"""

SPLIT_OWNER = f"SELECT unique_id, {_OWNER_SPLIT_COLUMNS} FROM housing"

SPLIT_TRIMMED = f"""
    SELECT unique_id, nullif(trim(COLUMNS('_split_'), ' '), '')
    FROM (SELECT unique_id, {_PROPERTY_SPLIT_COLUMNS},
                 regexp_extract(owner_address, '(?s)^(.*),[^,]*,[^,]*$', 1) AS owner_split_address,
                 string_split(owner_address, ',')[-2] AS owner_split_city,
                 string_split(owner_address, ',')[-1] AS owner_split_state
          FROM housing)"""

VACANT_COUNTS = """
    SELECT sold_as_vacant, count(sold_as_vacant) AS value_count,
           rank() OVER (ORDER BY count(sold_as_vacant)) AS sort_rank
    FROM housing GROUP BY sold_as_vacant"""

RECODED_VACANT = (
    f"SELECT unique_id, sold_as_vacant, {_RECODED_VACANT_FLAG} AS recoded FROM housing"
)

DUPLICATES = f"""
    SELECT unique_id, {_DUPLICATE_KEY}, rank() OVER (PARTITION BY {_DUPLICATE_KEY} ORDER BY unique_id) AS row_num
    FROM ({_FILLED_HOUSING}) QUALIFY row_num > 1"""

WIDTH_VIOLATIONS = f"""
    SELECT unique_id, column_name, length(part)::INTEGER AS value_length,
           if(column_name = 'owner_split_state', 50, 255) AS max_length
    FROM (UNPIVOT (SELECT unique_id, {_PROPERTY_SPLIT_COLUMNS}, {_OWNER_SPLIT_COLUMNS} FROM ({_FILLED_HOUSING}))
          ON COLUMNS('_split_') INTO NAME column_name VALUE part)
    WHERE value_length > max_length"""

CLEANING_AUDIT = f"""
    SELECT count(*) AS input_rows, count(*) FILTER (had_time) AS times_dropped,
           count(*) FILTER (was_filled) AS addresses_filled,
           count(*) FILTER (property_address IS NULL) AS addresses_missing,
           count(*) FILTER (NOT contains(property_address, ',')) AS addresses_without_comma,
           count(*) FILTER ({_NORMALIZED_VACANT_FLAG} IN ('Y', 'N')) AS flags_recoded,
           count(*) - count(DISTINCT row({_DUPLICATE_KEY})) AS duplicates_removed,
           count(DISTINCT row({_DUPLICATE_KEY})) AS output_rows
    FROM ({_FILLED_HOUSING})"""

CLEAN_SALES = _CLEAN_SALES_TEMPLATE.format(sales="housing")

MERGED_SALES = f"""
    SELECT {_COLUMNS} FROM housing WHERE unique_id NOT IN (SELECT unique_id FROM housing_changes)
    UNION ALL
    SELECT {_COLUMNS} FROM housing_changes
    QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND op <> 'D'"""

CLEAN_MERGED_SALES = _CLEAN_SALES_TEMPLATE.format(sales=f"({MERGED_SALES})")
