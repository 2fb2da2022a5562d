"""DuckDB SQL that states what several jobs return, over the raw extracts
registered as views under their table names.

The cleaning rules are re-expressed here independently of the Spark code
(text helpers below expand to DuckDB expressions), so comparing both engines
checks the Spark plans against a second formulation. Engine differences are
handled explicitly: DuckDB accepts unpadded dates and underscores in numbers,
so inputs are guarded by fixed patterns first.
"""

from __future__ import annotations

NULL_TOKEN_RE = (
    r"(?i)^\s*(n[\s./-]?a|nan|null|none|nil|missing|unknown|errors|err(or)?|fail(ed)?|invalid)\s*$"
)


def _nt(c: str) -> str:
    return f"(CASE WHEN regexp_matches(trim({c}), '{NULL_TOKEN_RE}') THEN NULL ELSE trim({c}) END)"


def _dec(c: str) -> str:
    s = f"replace({_nt(c)}, ',', '.')"
    plain = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
    expo = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+$"
    return (
        f"(CASE WHEN regexp_matches({s}, '{plain}') THEN TRY_CAST({s} AS DECIMAL(15,2)) "
        f"WHEN regexp_matches({s}, '{expo}') THEN TRY_CAST(TRY_CAST({s} AS DOUBLE) AS DECIMAL(15,2)) END)"
    )


def _ts(c: str) -> str:
    s = f"replace({_nt(c)}, '/', '-')"
    shape = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
    return (
        f"(CASE WHEN regexp_matches({s}, '{shape}') THEN coalesce("
        f"try_strptime({s}, '%Y-%m-%d %H:%M:%S'), try_strptime({s}, '%Y-%d-%m %H:%M:%S')) END)"
    )


def _date(c: str) -> str:
    s = f"replace({_nt(c)}, '/', '-')"
    return (
        f"(CASE WHEN regexp_matches({s}, '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}$') THEN CAST(try_strptime({s}, '%d-%m-%Y') AS DATE) "
        f"WHEN regexp_matches({s}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN CAST(try_strptime({s}, '%Y-%m-%d') AS DATE) END)"
    )


def _title(c: str) -> str:
    return (f"array_to_string(list_transform(string_split(trim({c}), ' '), "
            f"lambda w: upper(w[1]) || lower(w[2:])), ' ')")


def _flag(c: str) -> str:
    return f"coalesce(lower(trim({c}, ' \t\n\r')) IN ('t', 'true', 'y', 'yes', '1'), false)"


_WORDS = {
    "zero": 0, "one": 1, "two": 2, "three": 3, "four": 4, "five": 5, "six": 6, "seven": 7, "eight": 8,
    "nine": 9, "ten": 10, "eleven": 11, "twelve": 12, "thirteen": 13, "fourteen": 14, "fifteen": 15,
    "sixteen": 16, "seventeen": 17, "eighteen": 18, "nineteen": 19, "twenty": 20, "thirty": 30,
    "forty": 40, "fifty": 50, "sixty": 60, "seventy": 70, "eighty": 80, "ninety": 90, "hundred": 100,
    "thousand": 1000, "million": 1000000, "billion": 1000000000,
}


def _int(c: str) -> str:
    s = f"replace({_nt(c)}, ',', '.')"
    toks = (f"list_filter(regexp_split_to_array(lower(trim(replace({s}, '-', ' '))), '\\s+'), "
            f"lambda t: t <> '' AND t <> 'and')")
    value = "CASE t " + " ".join(f"WHEN '{w}' THEN {v}" for w, v in _WORDS.items()) + " END"
    base = "(CASE WHEN acc.c = 0 THEN 1 ELSE acc.c END)"
    step = (f"lambda acc, v: {{'t': CASE WHEN v >= 1000 THEN acc.t + {base} * v ELSE acc.t END, "
            f"'c': CASE WHEN v >= 1000 THEN 0 WHEN v = 100 THEN {base} * 100 ELSE acc.c + coalesce(v, 0) END, "
            f"'ok': acc.ok AND v IS NOT NULL}}")
    fold = (f"list_reduce(list_transform({toks}, lambda t: CAST({value} AS BIGINT)), {step}, "
            f"{{'t': 0::BIGINT, 'c': 0::BIGINT, 'ok': true}})")
    words = (f"(CASE WHEN len({toks}) > 0 AND ({fold}).ok AND ({fold}).t + ({fold}).c <= 2147483647 "
             f"THEN CAST(({fold}).t + ({fold}).c AS INTEGER) END)")
    return f"(CASE WHEN regexp_matches({s}, '^[0-9]+$') THEN TRY_CAST({s} AS INTEGER) ELSE {words} END)"


def _region_map() -> str:
    from stockmart.functions.geography import PROVINCE_TO_REGION

    pairs = {k.lower(): v for k, v in PROVINCE_TO_REGION.items()}
    return "MAP {" + ", ".join(f"'{k}': '{v}'" for k, v in pairs.items()) + "}"


def _region_of(c: str) -> str:
    return f"map_extract_value({_region_map()}, lower(trim({c})))"


def _loc_type(c: str) -> str:
    once = f"regexp_replace(lower(trim({c})), '([a-zA-Z])[^a-zA-Z]+([a-zA-Z])', '\\1 \\2', 'g')"
    return f"regexp_replace({once}, '([a-zA-Z])[^a-zA-Z]+([a-zA-Z])', '\\1 \\2', 'g')"


def _stock(c: str, fill: int) -> str:
    return f"coalesce({_dec(c)}, {fill}::DECIMAL(15,2))"


CLEANED_VIEWS = f"""
WITH
c_locations AS (
  SELECT location_id, concat_ws('-', CASE WHEN lt = 'regional warehouse' THEN 'WH' ELSE 'LOC' END,
                                upper(substring(city, 1, 3))) AS location_code,
         location_name, CASE WHEN lt = 'regional warehouse' THEN 'regional_warehouse' ELSE lt END AS location_type,
         address, city, postal_code, region, storage_capacity_m3, is_active, raw_file_path
  FROM (SELECT location_id::BIGINT AS location_id, {_loc_type('location_type')} AS lt, {_title('city')} AS city,
               {_title('location_name')} AS location_name, {_title('address')} AS address,
               regexp_extract(postal_code, '(\\d+)', 1) AS postal_code,
               replace(lower(trim(region)), 'be-', '') AS region, storage_capacity_m3,
               {_flag('is_active')} AS is_active, raw_file_path
        FROM locations)
  WHERE location_name IS NOT NULL AND address IS NOT NULL
),
c_customers AS (
  SELECT * FROM (
    SELECT customer_id::BIGINT AS customer_id, replace(trim(customer_code), '000', 'T-D00') AS customer_code,
           {_title('customer_name')} AS customer_name, coalesce(lower(trim(customer_type)), 'individual') AS customer_type,
           {_title('address')} AS address, {_title('city')} AS city, regexp_extract(postal_code, '(\\d+)', 1) AS postal_code,
           replace(lower(trim(region)), 'be-', '') AS region, {_flag('is_professional')} AS is_professional,
           {_flag('is_active')} AS is_active, raw_file_path
    FROM customers)
  WHERE customer_name IS NOT NULL AND address IS NOT NULL
),
c_suppliers AS (
  SELECT * FROM (
    SELECT supplier_id::BIGINT AS supplier_id, replace(trim(supplier_code), 'SUP', 'SUP-') AS supplier_code,
           trim(supplier_name) AS supplier_name, {_title('contact_name')} AS contact_name,
           replace(lower(trim(email)), ' at ', '@') AS email, {_title('country')} AS country,
           {_dec('avg_lead_time_days')} AS avg_lead_time_days, {_dec('reliability_score')} AS reliability_score, {_flag('is_active')} AS is_active, raw_file_path
    FROM suppliers)
  WHERE contact_name IS NOT NULL AND email IS NOT NULL
),
c_products AS (
  SELECT * FROM (
    SELECT product_id::BIGINT AS product_id, replace(trim(sku), 'SKU', 'SKU-') AS sku, trim(product_name) AS product_name,
           {_title('category')} AS category, coalesce({_title('subcategory')}, 'Unknown') AS subcategory, {_title('brand')} AS brand,
           lower(trim(unit_of_measure)) AS unit_of_measure, {_dec("replace(unit_weight_kg, '-', '')")} AS unit_weight_kg, {_dec("replace(unit_price_eur, '-', '')")} AS unit_price_eur,
           {_int("replace(trim(lead_time_days), 'days', '')")} AS lead_time_days,
           CAST(CASE WHEN ceil({_dec('trim(min_order_qty)')}) > 0 THEN ceil({_dec('trim(min_order_qty)')}) ELSE 1 END AS DECIMAL(15,2)) AS min_order_qty,
           {_flag('is_active')} AS is_active, {_ts('created_at')} AS created_at, {_ts('updated_at')} AS updated_at, raw_file_path
    FROM products)
  WHERE lead_time_days > 0 AND created_at IS NOT NULL AND updated_at IS NOT NULL
),
c_product_suppliers AS (
  SELECT * FROM (
    SELECT id::BIGINT AS id, product_id::BIGINT AS product_id, supplier_id::BIGINT AS supplier_id,
           {_dec('supplier_unit_cost_eur')} AS supplier_unit_cost_eur, {_int('supplier_lead_time_days')} AS supplier_lead_time_days,
           {_flag('is_preferred')} AS is_preferred, raw_file_path
    FROM product_suppliers)
  WHERE supplier_unit_cost_eur > 0 AND product_id IS NOT NULL AND supplier_id IS NOT NULL AND supplier_lead_time_days > 0
),
c_inventory AS (
  SELECT * FROM (
    SELECT inventory_id::BIGINT AS inventory_id, product_id::BIGINT AS product_id, location_id::BIGINT AS location_id,
           {_stock('qty_on_hand', 50)} AS qty_on_hand, {_stock('qty_reserved', 0)} AS qty_reserved, {_stock('min_stock_level', 50)} AS min_stock_level,
           {_stock('reorder_point', 20)} AS reorder_point, {_stock('max_stock_level', 100)} AS max_stock_level, {_ts('last_updated')} AS last_updated, raw_file_path
    FROM inventory)
  WHERE product_id IS NOT NULL AND location_id IS NOT NULL AND qty_on_hand > -1 AND qty_reserved > -1
    AND min_stock_level > -1 AND reorder_point > -1 AND max_stock_level > -1 AND last_updated IS NOT NULL
),
c_sales_orders AS (
  SELECT * FROM (
    SELECT order_id::BIGINT AS order_id, customer_id::BIGINT AS customer_id, location_id::BIGINT AS location_id,
           {_ts('order_ts')} AS order_ts, lower(trim(status)) AS status, lower(trim(source)) AS source,
           {_dec('total_amount_eur')} AS total_amount_eur, raw_file_path
    FROM sales_orders)
  WHERE customer_id IS NOT NULL AND location_id IS NOT NULL AND order_ts IS NOT NULL
    AND source IS NOT NULL AND total_amount_eur > 0
),
c_sales_order_lines AS (
  SELECT * FROM (
    SELECT line_id::BIGINT AS line_id, order_id::BIGINT AS order_id, product_id::BIGINT AS product_id,
           {_stock('qty_ordered', 0)} AS qty_ordered, {_stock('qty_fulfilled', 0)} AS qty_fulfilled,
           {_dec('unit_price_eur')} AS unit_price_eur, {_dec('line_total_eur')} AS line_total_eur, raw_file_path
    FROM sales_order_lines)
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND qty_ordered > -1 AND qty_fulfilled > -1
    AND unit_price_eur > 0 AND line_total_eur > 0
),
c_purchase_orders AS (
  SELECT * FROM (
    SELECT po_id::BIGINT AS po_id, supplier_id::BIGINT AS supplier_id, location_id::BIGINT AS location_id,
           {_ts('created_at')} AS created_at, {_date('expected_delivery')} AS expected_delivery,
           {_date('actual_delivery')} AS actual_delivery, {_nt('actual_delivery')} AS actual_text,
           lower(trim(status)) AS status, {_dec('total_cost_eur')} AS total_cost_eur, raw_file_path
    FROM purchase_orders)
  WHERE po_id IS NOT NULL AND supplier_id IS NOT NULL AND location_id IS NOT NULL AND created_at IS NOT NULL
    AND expected_delivery IS NOT NULL AND (actual_delivery IS NOT NULL OR actual_text IS NULL)
    AND total_cost_eur > 0
),
c_purchase_order_lines AS (
  SELECT * FROM (
    SELECT line_id::BIGINT AS line_id, po_id::BIGINT AS po_id, product_id::BIGINT AS product_id,
           {_stock('qty_ordered', 0)} AS qty_ordered, {_stock('qty_received', 0)} AS qty_received,
           {_dec('unit_cost_eur')} AS unit_cost_eur, {_dec('line_total_eur')} AS line_total_eur, raw_file_path
    FROM purchase_order_lines)
  WHERE po_id IS NOT NULL AND product_id IS NOT NULL AND qty_ordered > -1 AND qty_received > -1
    AND unit_cost_eur > 0 AND line_total_eur > 0
),
c_inventory_movements AS (
  SELECT * FROM (
    SELECT movement_id::BIGINT AS movement_id, product_id::BIGINT AS product_id, location_id::BIGINT AS location_id,
           lower(trim(movement_type)) AS movement_type, {_dec('qty_delta')} AS qty_delta,
           ref_order_id::BIGINT AS ref_order_id, lower(trim(ref_order_type)) AS ref_order_type,
           {_ts('movement_ts')} AS movement_ts, lower(trim(notes)) AS notes, raw_file_path
    FROM inventory_movements)
  WHERE movement_id IS NOT NULL AND product_id IS NOT NULL AND location_id IS NOT NULL AND movement_ts IS NOT NULL
),
d_orders AS (SELECT DISTINCT * FROM c_sales_orders),
d_lines AS (SELECT DISTINCT * FROM c_sales_order_lines),
d_pos AS (SELECT DISTINCT * EXCLUDE (actual_text) FROM c_purchase_orders),
d_plines AS (SELECT DISTINCT * FROM c_purchase_order_lines),
d_moves AS (SELECT DISTINCT * FROM c_inventory_movements),
d_products AS (SELECT DISTINCT * FROM c_products),
d_sourcing AS (SELECT DISTINCT * FROM c_product_suppliers),
d_inventory AS (SELECT DISTINCT * FROM c_inventory),
current_products AS (
  SELECT product_id,
         arg_min(category, (-epoch_us(updated_at), category IS NULL, category)) AS category,
         arg_min(unit_price_eur, (-epoch_us(updated_at), unit_price_eur IS NULL, unit_price_eur)) AS unit_price_eur,
         arg_min(lead_time_days, (-epoch_us(updated_at), lead_time_days IS NULL, lead_time_days)) AS lead_time_days,
         arg_min(min_order_qty, (-epoch_us(updated_at), min_order_qty IS NULL, min_order_qty)) AS min_order_qty
  FROM c_products GROUP BY product_id
),
preferred AS (
  SELECT product_id,
         arg_min(supplier_id, (NOT is_preferred, supplier_unit_cost_eur, supplier_id, supplier_lead_time_days)) AS supplier_id,
         arg_min(supplier_unit_cost_eur, (NOT is_preferred, supplier_unit_cost_eur, supplier_id, supplier_lead_time_days)) AS supplier_unit_cost_eur,
         arg_min(supplier_lead_time_days, (NOT is_preferred, supplier_unit_cost_eur, supplier_id, supplier_lead_time_days)) AS supplier_lead_time_days,
         arg_min(is_preferred, (NOT is_preferred, supplier_unit_cost_eur, supplier_id, supplier_lead_time_days)) AS is_preferred
  FROM d_sourcing GROUP BY product_id
),
latest_inventory AS (
  SELECT product_id, location_id,
         arg_max(inventory_id, (last_updated, inventory_id)) AS inventory_id,
         arg_max(qty_on_hand, (last_updated, inventory_id)) AS qty_on_hand,
         arg_max(qty_reserved, (last_updated, inventory_id)) AS qty_reserved,
         arg_max(min_stock_level, (last_updated, inventory_id)) AS min_stock_level,
         arg_max(reorder_point, (last_updated, inventory_id)) AS reorder_point,
         arg_max(max_stock_level, (last_updated, inventory_id)) AS max_stock_level,
         max(last_updated) AS last_updated, count(*) AS snapshots
  FROM d_inventory GROUP BY product_id, location_id
),
counted AS (
  SELECT l.*, o.order_ts, o.status, o.customer_id, o.location_id, o.source
  FROM d_lines l JOIN d_orders o USING (order_id)
  WHERE o.status IN ('fulfilled', 'partial')
)
"""

CLEAN_SALES_ORDERS_SQL = CLEANED_VIEWS + "SELECT * FROM c_sales_orders"

CLEAN_SALES_LINES_SQL = CLEANED_VIEWS + "SELECT * FROM c_sales_order_lines"

CLEAN_PURCHASE_ORDERS_SQL = CLEANED_VIEWS + "SELECT * EXCLUDE (actual_text) FROM c_purchase_orders"

CLEAN_MOVEMENTS_SQL = CLEANED_VIEWS + """
SELECT movement_id, product_id, location_id, movement_type, qty_delta, ref_order_id, ref_order_type,
       movement_ts, notes, raw_file_path FROM c_inventory_movements"""

DEMAND_SQL = CLEANED_VIEWS + """
SELECT product_id, CAST(date_trunc('month', order_ts) AS DATE) AS month,
       CAST(sum(qty_ordered) AS DECIMAL(15,2)) AS gross_demand,
       CAST(sum(qty_fulfilled) AS DECIMAL(15,2)) AS served_demand
FROM counted GROUP BY ALL"""

DEMAND_SHORTAGE_SQL = CLEANED_VIEWS + """
SELECT product_id, CAST(date_trunc('month', order_ts) AS DATE) AS month,
       CAST(sum(qty_ordered) AS DECIMAL(15,2)) AS gross_demand,
       CAST(sum(qty_fulfilled) AS DECIMAL(15,2)) AS served_demand,
       CAST(sum(qty_ordered) - sum(qty_fulfilled) AS DECIMAL(15,2)) AS shortage,
       CAST(count(DISTINCT CASE WHEN status = 'partial' THEN order_id END) AS BIGINT) AS partial_orders,
       CASE WHEN sum(qty_ordered) <> 0 THEN CAST(sum(qty_fulfilled) AS DOUBLE) / CAST(sum(qty_ordered) AS DOUBLE) END AS fill_rate
FROM counted GROUP BY 1, 2"""

CHANNEL_MONTHLY_REVENUE_SQL = CLEANED_VIEWS + """
SELECT CAST(date_trunc('month', o.order_ts) AS DATE) AS month, o.source, o.status,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(l.qty_ordered) AS DECIMAL(15,2)) AS qty_ordered,
       CAST(sum(l.line_total_eur) AS DECIMAL(15,2)) AS revenue
FROM d_lines l JOIN d_orders o USING (order_id) GROUP BY 1, 2, 3"""

DAILY_STOCK_SQL = CLEANED_VIEWS + """
SELECT product_id, location_id, stock_date, CAST(day_net AS DECIMAL(15,2)) AS day_net,
       CAST(sum(day_net) OVER (PARTITION BY product_id, location_id ORDER BY stock_date) AS DECIMAL(15,2)) AS end_of_day_stock
FROM (SELECT product_id, location_id, CAST(movement_ts AS DATE) AS stock_date, sum(coalesce(qty_delta, 0)) AS day_net
      FROM d_moves GROUP BY 1, 2, 3)"""

CHECK_NEGATIVE_STOCK_SQL = f"SELECT product_id, location_id, stock_date, end_of_day_stock FROM ({DAILY_STOCK_SQL}) WHERE end_of_day_stock < 0"

MONTHLY_MOVEMENT_SUMMARY_SQL = CLEANED_VIEWS + """
SELECT CAST(date_trunc('month', movement_ts) AS DATE) AS month, location_id, movement_type,
       CAST(count(*) AS BIGINT) AS movements,
       CAST(coalesce(sum(CASE WHEN qty_delta > 0 THEN qty_delta END), 0) AS DECIMAL(15,2)) AS inbound,
       CAST(coalesce(sum(CASE WHEN qty_delta < 0 THEN -qty_delta END), 0) AS DECIMAL(15,2)) AS outbound,
       CAST(coalesce(sum(qty_delta), 0) AS DECIMAL(15,2)) AS net
FROM d_moves GROUP BY 1, 2, 3"""

PARTIAL_DELIVERIES_SQL = CLEANED_VIEWS + """
SELECT l.po_id, l.line_id, o.supplier_id, l.product_id, l.qty_ordered, l.qty_received,
       CAST(l.qty_ordered - l.qty_received AS DECIMAL(15,2)) AS missing_qty
FROM d_plines l JOIN d_pos o USING (po_id)
WHERE o.actual_delivery IS NOT NULL AND l.qty_received < l.qty_ordered"""

ACTUAL_LEAD_TIME_SQL = CLEANED_VIEWS + """
SELECT po_id, supplier_id, CAST(created_at AS DATE) AS created_date, actual_delivery,
       CAST(actual_delivery - CAST(created_at AS DATE) AS INTEGER) AS actual_lead_time_days
FROM d_pos"""

CHECK_LINE_TOTAL_SQL = CLEANED_VIEWS + """
SELECT * FROM (
  SELECT 'sales' AS line_kind, line_id, order_id, CAST(round(qty_ordered * unit_price_eur, 2) AS DECIMAL(15,2)) AS expected_total, line_total_eur FROM d_lines
  UNION ALL
  SELECT 'purchase', line_id, po_id, CAST(round(qty_ordered * unit_cost_eur, 2) AS DECIMAL(15,2)), line_total_eur FROM d_plines
) WHERE expected_total <> line_total_eur"""

ORDER_TOTAL_CHECK_SQL = CLEANED_VIEWS + """
SELECT o.order_id, o.total_amount_eur AS header_total, CAST(s.lines_total AS DECIMAL(15,2)) AS lines_total,
       CAST(o.total_amount_eur - s.lines_total AS DECIMAL(15,2)) AS difference
FROM d_orders o JOIN (SELECT order_id, sum(line_total_eur) AS lines_total FROM d_lines GROUP BY 1) s USING (order_id)
WHERE o.total_amount_eur <> s.lines_total"""

OVERDUE_PURCHASES_SQL = CLEANED_VIEWS + """
SELECT po_id, supplier_id, location_id, expected_delivery,
       CAST(DATE '2025-12-31' - expected_delivery AS INTEGER) AS days_overdue
FROM d_pos WHERE status IN ('sent', 'confirmed', 'partial') AND actual_delivery IS NULL
  AND expected_delivery < DATE '2025-12-31'"""

SALE_MOVEMENTS_SQL = CLEANED_VIEWS + """
SELECT l.product_id, o.location_id, 'sale' AS movement_type, CAST(-l.qty_fulfilled AS DECIMAL(15,2)) AS qty_delta,
       o.order_id AS ref_order_id, 'sales_order' AS ref_order_type, o.order_ts AS movement_ts,
       'Fulfilled from sales order ' || CAST(o.order_id AS VARCHAR) AS notes
FROM d_lines l JOIN d_orders o USING (order_id) WHERE l.qty_fulfilled > 0"""


CLEAN_LOCATIONS_SQL = CLEANED_VIEWS + "SELECT * FROM c_locations"
CLEAN_CUSTOMERS_SQL = CLEANED_VIEWS + "SELECT * FROM c_customers"
CLEAN_SUPPLIERS_SQL = CLEANED_VIEWS + """
SELECT supplier_id, supplier_code, supplier_name, contact_name, email, country, avg_lead_time_days,
       reliability_score, is_active, raw_file_path FROM c_suppliers"""
CLEAN_PRODUCTS_SQL = CLEANED_VIEWS + "SELECT * FROM c_products"
CLEAN_PRODUCT_SUPPLIERS_SQL = CLEANED_VIEWS + "SELECT * FROM c_product_suppliers"
CLEAN_INVENTORY_SQL = CLEANED_VIEWS + "SELECT * FROM c_inventory"
CLEAN_PURCHASE_LINES_SQL = CLEANED_VIEWS + "SELECT * FROM c_purchase_order_lines"

DIM_CUSTOMER_SQL = CLEANED_VIEWS + f"""
SELECT CAST(row_number() OVER (ORDER BY customer_id_source NULLS FIRST, customer_code NULLS FIRST, customer_name NULLS FIRST, customer_type NULLS FIRST, customer_status NULLS FIRST, customer_segment NULLS FIRST, address NULLS FIRST, city NULLS FIRST, postal_code NULLS FIRST, province NULLS FIRST, region NULLS FIRST) AS BIGINT) AS sk_dim_customer, customer_id_source, customer_code, customer_name, customer_type, customer_status, customer_segment, address, city, postal_code, province, region FROM (
  SELECT DISTINCT customer_id AS customer_id_source, customer_code, customer_name, customer_type,
         CASE WHEN is_active THEN 'active' ELSE 'inactive' END AS customer_status,
         CASE WHEN is_professional THEN 'professional' ELSE 'individual' END AS customer_segment,
         address, city, postal_code, region AS province, {_region_of('region')} AS region
  FROM c_customers)"""

DIM_LOCATION_SQL = CLEANED_VIEWS + f"""
SELECT CAST(row_number() OVER (ORDER BY location_id_source NULLS FIRST, location_code NULLS FIRST, location_name NULLS FIRST, location_type NULLS FIRST, location_status NULLS FIRST, address NULLS FIRST, city NULLS FIRST, postal_code NULLS FIRST, province NULLS FIRST, region NULLS FIRST, storage_capacity_m3 NULLS FIRST) AS BIGINT) AS sk_dim_location, location_id_source, location_code, location_name, location_type, location_status, address, city, postal_code, province, region, storage_capacity_m3 FROM (
  SELECT DISTINCT location_id AS location_id_source, location_code, location_name, location_type,
         CASE WHEN is_active THEN 'active' ELSE 'inactive' END AS location_status,
         address, city, postal_code, region AS province, {_region_of('region')} AS region,
         {_dec('storage_capacity_m3')} AS storage_capacity_m3
  FROM c_locations)"""

DIM_PRODUCT_SQL = CLEANED_VIEWS + """
SELECT CAST(row_number() OVER (ORDER BY product_id_source NULLS FIRST, sku NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST, subcategory NULLS FIRST, brand NULLS FIRST, product_status NULLS FIRST, unit_of_measure NULLS FIRST, unit_weight_kg NULLS FIRST, lead_time_days NULLS FIRST, min_order_qty NULLS FIRST) AS BIGINT) AS sk_dim_product, product_id_source, sku, product_name, category, subcategory, brand, product_status, unit_of_measure, unit_weight_kg, lead_time_days, min_order_qty FROM (
  SELECT DISTINCT product_id AS product_id_source, sku, product_name, category, subcategory, brand,
         CASE WHEN is_active THEN 'active' ELSE 'inactive' END AS product_status,
         unit_of_measure, unit_weight_kg, lead_time_days, min_order_qty
  FROM c_products)"""

DIM_SUPPLIER_SQL = CLEANED_VIEWS + """
SELECT CAST(row_number() OVER (ORDER BY supplier_id_source NULLS FIRST, supplier_code NULLS FIRST, supplier_name NULLS FIRST, supplier_status NULLS FIRST, contact_name NULLS FIRST, country NULLS FIRST, email NULLS FIRST, avg_lead_time_days NULLS FIRST, reliability_score NULLS FIRST) AS BIGINT) AS sk_dim_supplier, supplier_id_source, supplier_code, supplier_name, supplier_status, contact_name, country, email, avg_lead_time_days, reliability_score FROM (
  SELECT DISTINCT supplier_id AS supplier_id_source, supplier_code, supplier_name,
         CASE WHEN is_active THEN 'active' ELSE 'inactive' END AS supplier_status,
         contact_name, country, email, avg_lead_time_days, reliability_score
  FROM c_suppliers)"""


def _label_dim(table: str, column: str, key: str, code: str, name: str) -> str:
    return CLEANED_VIEWS + f"""
SELECT CAST(row_number() OVER (ORDER BY {column}) AS BIGINT) AS {key}, upper(substring({column}, 1, 3)) AS {code},
       {column} AS {name}
FROM (SELECT DISTINCT {column} FROM {table} WHERE {column} IS NOT NULL)"""


DIM_SALES_CHANNEL_SQL = _label_dim("c_sales_orders", "source", "sk_dim_sales_channel", "source_code", "source_name")
DIM_SALES_STATUS_SQL = _label_dim("c_sales_orders", "status", "sk_dim_sales_status", "status_code", "status_name")
DIM_PURCHASE_STATUS_SQL = _label_dim("c_purchase_orders", "status", "sk_dim_purchase_status", "status_code", "status_name")

PREFERRED_SUPPLIER_SQL = CLEANED_VIEWS + "SELECT * FROM preferred"

SUPPLIER_COST_SPREAD_SQL = CLEANED_VIEWS + """
SELECT product_id, CAST(count(DISTINCT supplier_id) AS BIGINT) AS suppliers,
       min(supplier_unit_cost_eur) AS min_cost, max(supplier_unit_cost_eur) AS max_cost,
       arg_min(supplier_id, (supplier_unit_cost_eur, supplier_id)) AS cheapest_supplier_id,
       min(CASE WHEN is_preferred THEN supplier_unit_cost_eur END) AS preferred_cost
FROM d_sourcing GROUP BY product_id HAVING count(DISTINCT supplier_id) >= 2"""

EFFECTIVE_LEAD_TIME_SQL = CLEANED_VIEWS + """
SELECT c.product_id, p.supplier_id,
       CAST(CASE WHEN p.supplier_id IS NOT NULL THEN p.supplier_lead_time_days ELSE c.lead_time_days END AS INTEGER) AS lead_time_days,
       CASE WHEN p.supplier_id IS NOT NULL THEN 'supplier' ELSE 'product' END AS lead_time_source
FROM current_products c LEFT JOIN preferred p USING (product_id)"""

ACTIVE_LOCATIONS_SQL = CLEANED_VIEWS + """
SELECT order_id, location_id, order_ts, status FROM d_orders
WHERE location_id IN (SELECT location_id FROM c_locations WHERE is_active)"""

MONTHLY_CATEGORY_DEMAND_SQL = CLEANED_VIEWS + """
SELECT CAST(date_trunc('month', l.order_ts) AS DATE) AS month, p.category,
       CAST(sum(l.qty_ordered) AS DECIMAL(15,2)) AS gross_demand,
       CAST(sum(l.qty_fulfilled) AS DECIMAL(15,2)) AS served_demand,
       CAST(sum(l.line_total_eur) AS DECIMAL(15,2)) AS revenue,
       CASE WHEN sum(l.qty_ordered) <> 0 THEN CAST(sum(l.qty_fulfilled) AS DOUBLE) / CAST(sum(l.qty_ordered) AS DOUBLE) END AS fill_rate
FROM counted l LEFT JOIN current_products p USING (product_id)
WHERE l.location_id IN (SELECT location_id FROM c_locations WHERE is_active)
GROUP BY 1, 2"""

HISTORICAL_REVENUE_SQL = CLEANED_VIEWS + """
SELECT s.product_id, CAST(round(s.q, 2) AS DECIMAL(15,2)) AS served_qty,
       CAST(round(s.r, 2) AS DECIMAL(15,2)) AS revenue_at_sale_price,
       CAST(p.unit_price_eur AS DECIMAL(15,2)) AS current_price,
       CAST(round(s.q * p.unit_price_eur, 2) AS DECIMAL(15,2)) AS revenue_at_current_price,
       CAST(round(s.q * p.unit_price_eur - s.r, 2) AS DECIMAL(15,2)) AS price_gap
FROM (SELECT product_id, sum(qty_fulfilled) AS q, sum(qty_fulfilled * unit_price_eur) AS r FROM counted GROUP BY 1) s
LEFT JOIN current_products p USING (product_id)"""

DEMAND_BY_SEGMENT_SQL = CLEANED_VIEWS + """
SELECT c.s.customer_type AS customer_type, c.s.is_professional AS is_professional,
       CAST(sum(l.qty_ordered) AS DECIMAL(15,2)) AS gross_demand,
       CAST(sum(l.qty_fulfilled) AS DECIMAL(15,2)) AS served_demand,
       CAST(count(DISTINCT l.order_id) AS BIGINT) AS orders
FROM counted l LEFT JOIN (
  SELECT customer_id, min({'customer_type': customer_type, 'is_professional': is_professional}) AS s
  FROM c_customers GROUP BY 1
) c USING (customer_id)
GROUP BY 1, 2"""

REGION_MONTHLY_REVENUE_SQL = CLEANED_VIEWS + f"""
SELECT CAST(date_trunc('month', l.order_ts) AS DATE) AS month, {_region_of('p.province')} AS region, p.province,
       CAST(sum(l.line_total_eur) AS DECIMAL(15,2)) AS revenue,
       CAST(sum(l.qty_fulfilled) AS DECIMAL(15,2)) AS served_qty,
       CAST(count(DISTINCT l.order_id) AS BIGINT) AS orders
FROM counted l LEFT JOIN (SELECT location_id, min(region) AS province FROM c_locations GROUP BY 1) p USING (location_id)
GROUP BY 1, 2, 3"""

INVENTORY_LATEST_STATE_SQL = CLEANED_VIEWS + """
SELECT product_id, location_id, inventory_id, qty_on_hand, qty_reserved, min_stock_level, reorder_point,
       max_stock_level, last_updated, CAST(snapshots AS BIGINT) AS snapshots FROM latest_inventory"""

STOCK_RECONCILIATION_SQL = CLEANED_VIEWS + """
SELECT coalesce(i.product_id, m.product_id) AS product_id, coalesce(i.location_id, m.location_id) AS location_id,
       i.qty_on_hand AS snapshot_qty, CAST(m.q AS DECIMAL(15,2)) AS ledger_qty,
       CAST(i.qty_on_hand - m.q AS DECIMAL(15,2)) AS difference
FROM latest_inventory i FULL OUTER JOIN (
  SELECT product_id, location_id, sum(coalesce(qty_delta, 0)) AS q FROM d_moves GROUP BY 1, 2
) m ON i.product_id = m.product_id AND i.location_id = m.location_id"""

STOCK_COVER_DAYS_SQL = CLEANED_VIEWS + """
SELECT i.product_id, i.location_id, CAST(i.qty_on_hand - i.qty_reserved AS DECIMAL(15,2)) AS available_stock,
       coalesce(s.a, 0.0) AS avg_daily_served,
       CASE WHEN coalesce(s.a, 0.0) <> 0 THEN CAST(i.qty_on_hand - i.qty_reserved AS DOUBLE) / s.a END AS cover_days
FROM latest_inventory i LEFT JOIN (
  SELECT product_id, location_id, CAST(sum(qty_fulfilled) AS DOUBLE) / 92.0 AS a FROM counted
  WHERE CAST(order_ts AS DATE) BETWEEN DATE '2025-10-01' AND DATE '2025-12-31' GROUP BY 1, 2
) s ON i.product_id = s.product_id AND i.location_id = s.location_id"""

REORDER_POINT_SQL = CLEANED_VIEWS + """
SELECT d.product_id, d.location_id, d.a AS avg_daily_demand, e.lead_time_days,
       d.a * e.lead_time_days + 0.0 AS reorder_point
FROM (SELECT product_id, location_id, CAST(sum(qty_ordered) AS DOUBLE) / 92.0 AS a FROM counted
      WHERE CAST(order_ts AS DATE) BETWEEN DATE '2025-10-01' AND DATE '2025-12-31' GROUP BY 1, 2) d
LEFT JOIN (
  SELECT c.product_id,
         CAST(CASE WHEN p.supplier_id IS NOT NULL THEN p.supplier_lead_time_days ELSE c.lead_time_days END AS INTEGER) AS lead_time_days
  FROM current_products c LEFT JOIN preferred p USING (product_id)
) e USING (product_id)"""

REPLENISHMENT_SQL = CLEANED_VIEWS + """
SELECT i.inventory_id, i.product_id, i.location_id, CAST(i.qty_on_hand - i.qty_reserved AS DECIMAL(15,2)) AS available_stock,
       p.supplier_id,
       CAST(greatest(i.max_stock_level - (i.qty_on_hand - i.qty_reserved), coalesce(c.min_order_qty, 1)) AS DECIMAL(15,2)) AS order_qty
FROM d_inventory i LEFT JOIN current_products c USING (product_id) LEFT JOIN preferred p USING (product_id)
WHERE i.qty_on_hand - i.qty_reserved < i.reorder_point"""

OPEN_PURCHASE_QUANTITY_SQL = CLEANED_VIEWS + """
SELECT l.product_id, o.location_id, CAST(sum(l.qty_ordered - l.qty_received) AS DECIMAL(15,2)) AS open_qty,
       CAST(count(DISTINCT l.po_id) AS BIGINT) AS open_orders, min(o.expected_delivery) AS earliest_expected
FROM d_plines l JOIN d_pos o USING (po_id)
WHERE o.status IN ('sent', 'confirmed', 'partial') AND l.qty_ordered > l.qty_received
GROUP BY 1, 2"""

SUPPLIER_PERFORMANCE_SQL = CLEANED_VIEWS + """
, delivered AS (SELECT * FROM d_pos WHERE actual_delivery IS NOT NULL)
SELECT h.supplier_id, h.n AS delivered_orders, h.lead AS avg_lead_time_days, h.on_time AS on_time_rate,
       CASE WHEN r.o <> 0 THEN CAST(r.r AS DOUBLE) / CAST(r.o AS DOUBLE) END AS received_ratio
FROM (SELECT supplier_id, CAST(count(*) AS BIGINT) AS n,
             avg(CAST(actual_delivery - CAST(created_at AS DATE) AS DOUBLE)) AS lead,
             avg(CASE WHEN actual_delivery <= expected_delivery THEN 1.0 ELSE 0.0 END) AS on_time
      FROM delivered GROUP BY 1) h
LEFT JOIN (SELECT d.supplier_id, sum(l.qty_received) AS r, sum(l.qty_ordered) AS o
           FROM d_plines l JOIN delivered d USING (po_id) GROUP BY 1) r USING (supplier_id)"""

CHECK_DELIVERY_ORDER_SQL = CLEANED_VIEWS + """
SELECT po_id, supplier_id, created_at, actual_delivery FROM d_pos WHERE actual_delivery < CAST(created_at AS DATE)"""

CHECK_OVER_FULFILLED_SQL = CLEANED_VIEWS + """
SELECT line_id, order_id, product_id, qty_ordered, qty_fulfilled FROM d_lines WHERE qty_fulfilled > qty_ordered"""

CHECK_OVER_RECEIVED_SQL = CLEANED_VIEWS + """
SELECT line_id, po_id, product_id, qty_ordered, qty_received FROM d_plines WHERE qty_received > qty_ordered"""

CHECK_RANGE_SQL = CLEANED_VIEWS + """
SELECT supplier_id, reliability_score FROM c_suppliers
WHERE reliability_score IS NOT NULL AND (reliability_score < 0 OR reliability_score > 1)"""

CHECK_DOMAIN_SQL = CLEANED_VIEWS + """
SELECT 'locations' AS table_name, location_id AS row_id, 'location_type' AS column_name, location_type AS value
  FROM c_locations WHERE location_type NOT IN ('sanicenter', 'regional_warehouse')
UNION ALL SELECT 'customers', customer_id, 'customer_type', customer_type FROM c_customers
  WHERE customer_type NOT IN ('plumber', 'contractor', 'architect', 'retailer', 'individual')
UNION ALL SELECT 'sales_orders', order_id, 'status', status FROM c_sales_orders
  WHERE status NOT IN ('pending', 'fulfilled', 'partial', 'cancelled')
UNION ALL SELECT 'sales_orders', order_id, 'source', source FROM c_sales_orders
  WHERE source NOT IN ('counter', 'phone', 'online', 'erp_import')
UNION ALL SELECT 'purchase_orders', po_id, 'status', status FROM c_purchase_orders
  WHERE status NOT IN ('draft', 'sent', 'confirmed', 'received', 'partial', 'cancelled')
UNION ALL SELECT 'inventory_movements', movement_id, 'movement_type', movement_type FROM c_inventory_movements
  WHERE movement_type NOT IN ('sale', 'po_receipt', 'adjustment', 'transfer', 'initial_stock')"""

OPENING_MOVEMENTS_SQL = CLEANED_VIEWS + """
SELECT product_id, location_id, 'initial_stock' AS movement_type, qty_on_hand AS qty_delta,
       CAST(NULL AS BIGINT) AS ref_order_id, CAST(NULL AS VARCHAR) AS ref_order_type,
       TIMESTAMP '2024-10-01 07:00:00' AS movement_ts, 'Opening stock balance 2024-10-01' AS notes
FROM c_inventory"""

RECEIPT_MOVEMENTS_SQL = CLEANED_VIEWS + """
SELECT l.product_id, o.location_id, 'po_receipt' AS movement_type, l.qty_received AS qty_delta,
       o.po_id AS ref_order_id, 'purchase_order' AS ref_order_type,
       CAST(o.actual_delivery AS TIMESTAMP) + INTERVAL 8 HOUR AS movement_ts,
       'Received from PO ' || CAST(o.po_id AS VARCHAR) || ' — supplier ' || CAST(o.supplier_id AS VARCHAR) AS notes
FROM d_plines l JOIN d_pos o USING (po_id)
WHERE l.qty_received > 0 AND o.actual_delivery IS NOT NULL"""

FACT_INVENTORY_SNAPSHOT_SQL = CLEANED_VIEWS + """
, dp AS (SELECT product_id_source, min(sk_dim_product) AS sk FROM (""" + DIM_PRODUCT_SQL.replace(CLEANED_VIEWS, "") + """) GROUP BY 1),
dl AS (SELECT location_id_source, min(sk_dim_location) AS sk FROM (""" + DIM_LOCATION_SQL.replace(CLEANED_VIEWS, "") + """) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY inventory_id_dd NULLS FIRST, sk_dim_product NULLS FIRST, sk_dim_location NULLS FIRST, last_updated_date_key NULLS FIRST, qty_on_hand NULLS FIRST, qty_reserved NULLS FIRST, min_stock_level NULLS FIRST, max_stock_level NULLS FIRST, reorder_point NULLS FIRST, available_stock NULLS FIRST, is_ruptured NULLS FIRST, is_below_min NULLS FIRST, is_below_reorder NULLS FIRST) AS BIGINT) AS sk_fact_inventory_snapshot, sk_dim_product, sk_dim_location, last_updated_date_key, inventory_id_dd, qty_on_hand, qty_reserved, min_stock_level, max_stock_level, reorder_point, available_stock, is_ruptured, is_below_min, is_below_reorder FROM (
  SELECT inventory_id AS inventory_id_dd, dp.sk AS sk_dim_product, dl.sk AS sk_dim_location,
         CAST(strftime(CAST(last_updated AS DATE), '%Y%m%d') AS INTEGER) AS last_updated_date_key,
         qty_on_hand, qty_reserved, min_stock_level, max_stock_level, reorder_point,
         CAST(qty_on_hand - qty_reserved AS DECIMAL(15,2)) AS available_stock,
         qty_on_hand - qty_reserved <= 0 AS is_ruptured, qty_on_hand - qty_reserved < min_stock_level AS is_below_min,
         qty_on_hand - qty_reserved < reorder_point AS is_below_reorder
  FROM d_inventory i JOIN dp ON i.product_id = dp.product_id_source JOIN dl ON i.location_id = dl.location_id_source
  WHERE CAST(last_updated AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2030-12-31')"""

GROUP_CODE_SQL = CLEANED_VIEWS + """
SELECT product_id, category, concat_ws('-', upper(substring(category, 1, 3)), CAST(product_id AS VARCHAR)) AS group_code
FROM c_products"""

_RAW = ["locations", "suppliers", "products", "customers", "product_suppliers", "inventory", "sales_orders",
        "sales_order_lines", "purchase_orders", "purchase_order_lines", "inventory_movements"]
_CLEANED = {t: f"c_{t}" for t in _RAW}

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, n AS column_name, (SELECT count(*) FROM {t}) AS row_count, CAST(v AS BIGINT) AS null_count
FROM (UNPIVOT (SELECT count_if(COLUMNS(*) IS NULL) FROM {t}) ON COLUMNS(*) INTO NAME n VALUE v)"""
    for t in _RAW
)

def _duplicate_rows() -> str:
    return "\nUNION ALL\n".join(
        f"""SELECT '{t}' AS table_name, r AS row_count, d AS distinct_rows, r - d AS duplicate_rows, k AS conflicting_keys
FROM (SELECT (SELECT count(*) FROM {t}) AS r, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS d,
             (SELECT count(*) FROM (SELECT {_first_column(t)} FROM (SELECT DISTINCT * FROM {t})
                                    GROUP BY 1 HAVING count(*) > 1)) AS k)"""
        for t in _RAW
    )


REJECT_SUMMARY_SQL = CLEANED_VIEWS + "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, i AS input_rows, k AS kept_rows, i - k AS rejected_rows
FROM (SELECT (SELECT count(*) FROM {t}) AS i, (SELECT count(*) FROM {_CLEANED[t]}) AS k)"""
    for t in _RAW
)


def _first_column(t: str) -> str:
    return {"locations": "location_id", "suppliers": "supplier_id", "products": "product_id",
            "customers": "customer_id", "product_suppliers": "id", "inventory": "inventory_id",
            "sales_orders": "order_id", "sales_order_lines": "line_id", "purchase_orders": "po_id",
            "purchase_order_lines": "line_id", "inventory_movements": "movement_id"}[t]


def _check_not_null() -> str:
    from stockmart.plans.quality import REQUIRED_COLUMNS

    parts = []
    for t, cols in REQUIRED_COLUMNS.items():
        first = _first_column(t)
        for c in [first, *cols]:
            parts.append(f"SELECT '{t}' AS table_name, {first} AS row_id, '{c}' AS column_name FROM {_CLEANED[t]} WHERE {c} IS NULL")
    return CLEANED_VIEWS + "\nUNION ALL\n".join(parts)


def _check_unique() -> str:
    from stockmart.plans.quality import UNIQUE_KEYS

    parts = []
    for t in _RAW:
        for cols in [[_first_column(t)], *UNIQUE_KEYS.get(t, [])]:
            keys = ", ".join(cols)
            present = " AND ".join(f"{c} IS NOT NULL" for c in cols)
            value = " || '|' || ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in cols)
            parts.append(
                f"SELECT '{t}' AS table_name, '{','.join(cols)}' AS key_columns, {value} AS key_value, count(*) AS row_count "
                f"FROM {_CLEANED[t]} WHERE {present} GROUP BY {keys} HAVING count(*) > 1"
            )
    return CLEANED_VIEWS + "\nUNION ALL\n".join(parts)


def _check_foreign_key() -> str:
    from stockmart.plans.quality import FOREIGN_KEYS

    parts = []
    for child, column, parent in FOREIGN_KEYS:
        parts.append(
            f"SELECT '{child}' AS child_table, {_first_column(child)} AS row_id, '{column}' AS column_name, "
            f"{column} AS missing_value FROM {_CLEANED[child]} WHERE {column} IS NOT NULL "
            f"AND {column} NOT IN (SELECT {_first_column(parent)} FROM {_CLEANED[parent]} WHERE {_first_column(parent)} IS NOT NULL)"
        )
    return CLEANED_VIEWS + "\nUNION ALL\n".join(parts)


DUPLICATE_ROWS_SQL = _duplicate_rows()
CHECK_NOT_NULL_SQL = _check_not_null()
CHECK_UNIQUE_SQL = _check_unique()
CHECK_FOREIGN_KEY_SQL = _check_foreign_key()

CONFORM_SCHEMA_SQL = CLEANED_VIEWS + """
SELECT product_id, sku, product_name, category, subcategory, brand, unit_of_measure,
       CAST(unit_weight_kg AS DECIMAL(8,3)) AS unit_weight_kg, CAST(unit_price_eur AS DECIMAL(10,2)) AS unit_price_eur,
       lead_time_days, CAST(min_order_qty AS DECIMAL(8,2)) AS min_order_qty, is_active, created_at, updated_at
FROM c_products
WHERE coalesce(length(sku) <= 20, true) AND coalesce(length(product_name) <= 150, true)
  AND coalesce(length(category) <= 50, true) AND coalesce(length(subcategory) <= 50, true)
  AND coalesce(length(brand) <= 50, true) AND coalesce(length(unit_of_measure) <= 20, true)
  AND coalesce(abs(unit_weight_kg) < 100000, true) AND coalesce(abs(unit_price_eur) < 100000000, true)
  AND coalesce(abs(min_order_qty) < 1000000, true)"""

CHECK_INACTIVE_PRODUCTS_SQL = CLEANED_VIEWS + """
, state AS (
  SELECT product_id, max(updated_at) AS inactive_since,
         arg_min(is_active, (-epoch_us(updated_at), is_active)) AS active
  FROM c_products GROUP BY 1
)
SELECT DISTINCT * FROM (
  SELECT 'sales' AS line_kind, l.line_id, l.product_id, o.order_ts AS txn_ts, s.inactive_since
  FROM d_lines l JOIN d_orders o USING (order_id) JOIN state s USING (product_id)
  WHERE NOT s.active AND o.order_ts > s.inactive_since
  UNION ALL
  SELECT 'purchase', l.line_id, l.product_id, o.created_at, s.inactive_since
  FROM d_plines l JOIN d_pos o USING (po_id) JOIN state s USING (product_id)
  WHERE NOT s.active AND o.created_at > s.inactive_since)"""

DAILY_STOCK_FILLED_SQL = CLEANED_VIEWS + """
, pairs AS (SELECT DISTINCT product_id, location_id FROM d_moves WHERE CAST(movement_ts AS DATE) <= DATE '2025-12-31'),
days AS (SELECT CAST(d AS DATE) AS stock_date FROM generate_series(DATE '2025-12-01', DATE '2025-12-31', INTERVAL 1 DAY) g(d))
SELECT p.product_id, p.location_id, days.stock_date,
       CAST((SELECT coalesce(sum(coalesce(m.qty_delta, 0)), 0) FROM d_moves m
             WHERE m.product_id = p.product_id AND m.location_id = p.location_id
               AND CAST(m.movement_ts AS DATE) <= days.stock_date) AS DECIMAL(15,2)) AS end_of_day_stock
FROM pairs p, days"""

PRODUCT_CURRENT_STATE_SQL = CLEANED_VIEWS + """
SELECT product_id, r.sku, r.product_name, r.category, r.subcategory, r.brand, r.unit_of_measure, r.unit_weight_kg,
       r.unit_price_eur, r.lead_time_days, r.min_order_qty, r.is_active, r.created_at, r.updated_at, versions_seen
FROM (SELECT product_id,
             arg_max({'sku': sku, 'product_name': product_name, 'category': category, 'subcategory': subcategory,
                      'brand': brand, 'unit_of_measure': unit_of_measure, 'unit_weight_kg': unit_weight_kg,
                      'unit_price_eur': unit_price_eur, 'lead_time_days': lead_time_days,
                      'min_order_qty': min_order_qty, 'is_active': is_active, 'created_at': created_at,
                      'updated_at': updated_at},
                     (updated_at, raw_file_path, unit_price_eur IS NOT NULL, -unit_price_eur)) AS r,
             CAST(count(*) AS BIGINT) AS versions_seen
      FROM d_products GROUP BY product_id)"""


def _lookup(dim_sql: str, natural: str, key: str, name: str) -> str:
    return f"{name} AS (SELECT {natural} AS nk, min({key}) AS sk FROM ({dim_sql.replace(CLEANED_VIEWS, '')}) GROUP BY 1)"


def _day_key(c: str) -> str:
    return (f"CASE WHEN CAST({c} AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2030-12-31' "
            f"THEN CAST(strftime(CAST({c} AS DATE), '%Y%m%d') AS INTEGER) END")


_SALES_FACT_COLUMNS = ("sales_order_line_id_dd, sk_dim_product, sk_dim_location, sk_dim_customer, sk_dim_sales_channel, "
                       "sk_dim_sales_status, date_key, sales_order_id_dd, qty_ordered, qty_fulfilled, unit_price_eur, "
                       "line_sales_amount_eur")

FACT_SALES_LINE_SQL = CLEANED_VIEWS + ", " + ", ".join([
    _lookup(DIM_PRODUCT_SQL, "product_id_source", "sk_dim_product", "lp"),
    _lookup(DIM_CUSTOMER_SQL, "customer_id_source", "sk_dim_customer", "lc"),
    _lookup(DIM_LOCATION_SQL, "location_id_source", "sk_dim_location", "ll"),
    _lookup(DIM_SALES_CHANNEL_SQL, "source_name", "sk_dim_sales_channel", "lch"),
    _lookup(DIM_SALES_STATUS_SQL, "status_name", "sk_dim_sales_status", "lst"),
]) + f"""
, rows AS (
  SELECT lp.sk AS sk_dim_product, ll.sk AS sk_dim_location, lc.sk AS sk_dim_customer, lch.sk AS sk_dim_sales_channel,
         lst.sk AS sk_dim_sales_status, {_day_key('o.order_ts')} AS date_key, l.line_id AS sales_order_line_id_dd,
         l.order_id AS sales_order_id_dd, l.qty_ordered, l.qty_fulfilled, l.unit_price_eur,
         l.line_total_eur AS line_sales_amount_eur
  FROM d_lines l JOIN d_orders o USING (order_id)
  LEFT JOIN lp ON l.product_id = lp.nk LEFT JOIN lc ON o.customer_id = lc.nk LEFT JOIN ll ON o.location_id = ll.nk
  LEFT JOIN lch ON o.source = lch.nk LEFT JOIN lst ON o.status = lst.nk
)
SELECT CAST(row_number() OVER (ORDER BY {", ".join(c.strip() + " NULLS FIRST" for c in _SALES_FACT_COLUMNS.split(","))}) AS BIGINT) AS sk_fact_sales_line,
       sk_dim_product, sk_dim_location, sk_dim_customer, sk_dim_sales_channel, sk_dim_sales_status, date_key,
       sales_order_line_id_dd, sales_order_id_dd, qty_ordered, qty_fulfilled, unit_price_eur, line_sales_amount_eur
FROM rows WHERE date_key IS NOT NULL AND sk_dim_product IS NOT NULL AND sk_dim_location IS NOT NULL
  AND sk_dim_customer IS NOT NULL"""

_PURCHASE_FACT_COLUMNS = ("purchase_order_line_id_dd, sk_dim_product, sk_dim_location, sk_dim_supplier, "
                          "sk_dim_purchase_status, created_date_key, expected_date_key, actual_date_key, "
                          "purchase_order_id_dd, qty_ordered, qty_received, unit_cost_eur, gross_purchase_amount")

FACT_PURCHASE_LINE_SQL = CLEANED_VIEWS + ", " + ", ".join([
    _lookup(DIM_PRODUCT_SQL, "product_id_source", "sk_dim_product", "lp"),
    _lookup(DIM_SUPPLIER_SQL, "supplier_id_source", "sk_dim_supplier", "ls"),
    _lookup(DIM_LOCATION_SQL, "location_id_source", "sk_dim_location", "ll"),
    _lookup(DIM_PURCHASE_STATUS_SQL, "status_name", "sk_dim_purchase_status", "lst"),
]) + f"""
, rows AS (
  SELECT lp.sk AS sk_dim_product, ll.sk AS sk_dim_location, ls.sk AS sk_dim_supplier, lst.sk AS sk_dim_purchase_status,
         {_day_key('o.created_at')} AS created_date_key, {_day_key('o.expected_delivery')} AS expected_date_key,
         {_day_key('o.actual_delivery')} AS actual_date_key, l.line_id AS purchase_order_line_id_dd,
         l.po_id AS purchase_order_id_dd, l.qty_ordered, l.qty_received, l.unit_cost_eur,
         l.line_total_eur AS gross_purchase_amount
  FROM d_plines l JOIN d_pos o USING (po_id)
  LEFT JOIN lp ON l.product_id = lp.nk LEFT JOIN ls ON o.supplier_id = ls.nk LEFT JOIN ll ON o.location_id = ll.nk
  LEFT JOIN lst ON o.status = lst.nk
)
SELECT CAST(row_number() OVER (ORDER BY {", ".join(c.strip() + " NULLS FIRST" for c in _PURCHASE_FACT_COLUMNS.split(","))}) AS BIGINT) AS sk_fact_purchase,
       sk_dim_product, sk_dim_location, sk_dim_supplier, sk_dim_purchase_status, created_date_key, expected_date_key,
       actual_date_key, purchase_order_line_id_dd, purchase_order_id_dd, qty_ordered, qty_received, unit_cost_eur,
       gross_purchase_amount
FROM rows WHERE created_date_key IS NOT NULL AND expected_date_key IS NOT NULL AND sk_dim_product IS NOT NULL
  AND sk_dim_location IS NOT NULL AND sk_dim_supplier IS NOT NULL"""

MOVEMENT_LEDGER_SQL = CLEANED_VIEWS + """
, opening AS (""" + OPENING_MOVEMENTS_SQL.replace(CLEANED_VIEWS, "") + """),
sales AS (""" + SALE_MOVEMENTS_SQL.replace(CLEANED_VIEWS, "") + """),
receipts AS (""" + RECEIPT_MOVEMENTS_SQL.replace(CLEANED_VIEWS, "") + """),
ledger AS (SELECT * FROM opening UNION ALL SELECT * FROM sales UNION ALL SELECT * FROM receipts)
SELECT CAST(row_number() OVER (ORDER BY movement_ts NULLS FIRST, product_id NULLS FIRST, location_id NULLS FIRST,
                                        movement_type NULLS FIRST, ref_order_id NULLS FIRST,
                                        ref_order_type NULLS FIRST, qty_delta NULLS FIRST, notes NULLS FIRST) AS BIGINT) AS movement_id,
       product_id, location_id, movement_type, qty_delta, ref_order_id, ref_order_type, movement_ts, notes
FROM ledger"""

STREAM_STOCK_BALANCE_SQL = CLEANED_VIEWS + """
SELECT product_id, location_id, CAST(sum(coalesce(qty_delta, 0)) AS DECIMAL(15,2)) AS balance,
       CAST(count(*) AS BIGINT) AS movements, max(movement_ts) AS last_movement_ts
FROM d_moves GROUP BY 1, 2"""

GROSS_MARGIN_SQL = CLEANED_VIEWS + """
, receipts AS (
  SELECT l.product_id, CAST(o.actual_delivery AS TIMESTAMP) + INTERVAL 8 HOUR AS ts, arg_max(l.unit_cost_eur, l.line_id) AS unit_cost
  FROM d_plines l JOIN d_pos o USING (po_id)
  WHERE l.qty_received > 0 AND o.actual_delivery IS NOT NULL GROUP BY 1, 2
), costed AS (
  SELECT c.product_id, CAST(date_trunc('month', c.order_ts) AS DATE) AS month, c.qty_fulfilled AS qty, c.unit_price_eur AS price, r.unit_cost
  FROM counted c ASOF LEFT JOIN receipts r ON c.product_id = r.product_id AND c.order_ts >= r.ts
), months AS (
  SELECT product_id, month,
         CAST(round(coalesce(sum(qty * price) FILTER (unit_cost IS NOT NULL), 0), 2) AS DECIMAL(15,2)) AS revenue,
         CAST(round(coalesce(sum(qty * unit_cost), 0), 2) AS DECIMAL(15,2)) AS cost,
         CAST(coalesce(sum(qty) FILTER (unit_cost IS NULL), 0) AS DECIMAL(15,2)) AS uncosted_qty
  FROM costed GROUP BY 1, 2
)
SELECT product_id, month, revenue, cost, CAST(revenue - cost AS DECIMAL(15,2)) AS margin, uncosted_qty FROM months"""

STOCK_AGE_SQL = CLEANED_VIEWS + """
, moves AS (SELECT * FROM d_moves WHERE CAST(movement_ts AS DATE) <= DATE '2025-12-31'),
balances AS (SELECT product_id, location_id, sum(coalesce(qty_delta, 0)) AS balance FROM moves GROUP BY 1, 2),
inbound AS (
  SELECT movement_id, product_id, location_id, movement_ts, qty_delta, balance - coalesce(sum(qty_delta) OVER (
           PARTITION BY product_id, location_id ORDER BY movement_ts DESC, movement_id DESC
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS needed
  FROM moves JOIN balances USING (product_id, location_id) WHERE qty_delta > 0
)
SELECT movement_id, product_id, location_id, movement_ts, CAST(least(qty_delta, needed) AS DECIMAL(15,2)) AS remaining_qty,
       CAST(DATE '2025-12-31' - CAST(movement_ts AS DATE) AS INTEGER) AS age_days
FROM inbound WHERE needed > 0"""

ALLOCATE_OPEN_ORDERS_SQL = CLEANED_VIEWS + """
, waiting AS (
  SELECT l.line_id, l.order_id, l.product_id, o.location_id, o.order_ts, l.qty_ordered - l.qty_fulfilled AS open_qty
  FROM d_lines l JOIN d_orders o USING (order_id) WHERE o.status IN ('pending', 'partial') AND l.qty_ordered > l.qty_fulfilled
), queue AS (
  SELECT w.*, coalesce(i.qty_on_hand - i.qty_reserved, 0) - coalesce(sum(open_qty) OVER (
           PARTITION BY w.product_id, w.location_id ORDER BY order_ts, order_id, line_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS remaining
  FROM waiting w LEFT JOIN latest_inventory i ON w.product_id = i.product_id AND w.location_id = i.location_id
)
SELECT line_id, order_id, product_id, location_id, CAST(open_qty AS DECIMAL(15,2)) AS open_qty,
       CAST(greatest(least(remaining, open_qty), 0) AS DECIMAL(15,2)) AS allocated_qty,
       CAST(open_qty - greatest(least(remaining, open_qty), 0) AS DECIMAL(15,2)) AS short_qty
FROM queue"""

ABC_CLASSIFICATION_SQL = CLEANED_VIEWS + """
, revenue AS (
  SELECT product_id, CAST(round(sum(served), 2) AS DECIMAL(15,2)) AS revenue
  FROM (SELECT product_id, qty_fulfilled * unit_price_eur AS served FROM counted UNION ALL SELECT product_id, 0 FROM c_products) GROUP BY 1
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id) AS revenue_rank,
         sum(revenue) OVER (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING) AS up_to, sum(revenue) OVER () AS total
  FROM revenue
)
SELECT product_id, revenue, revenue_rank, CASE WHEN total > 0 THEN CAST(up_to AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
       CASE WHEN total > 0 AND (up_to - revenue) * 100 < total * 80 THEN 'A' WHEN total > 0 AND (up_to - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""

SAFETY_STOCK_SQL = CLEANED_VIEWS + """
, days AS (
  SELECT product_id, location_id, datediff('day', DATE '2025-01-01', CAST(order_ts AS DATE)) AS day, sum(qty_ordered) AS qty
  FROM counted WHERE CAST(order_ts AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY 1, 2, 3
), pairs AS (
  SELECT DISTINCT d.product_id, d.location_id,
         CAST(CASE WHEN p.supplier_id IS NOT NULL THEN p.supplier_lead_time_days ELSE c.lead_time_days END AS INTEGER) AS lead_time_days
  FROM days d LEFT JOIN current_products c USING (product_id) LEFT JOIN preferred p ON c.product_id = p.product_id
), periods AS (
  SELECT product_id, location_id, unnest(generate_series(0, 365 - lead_time_days)) AS first_day FROM pairs WHERE lead_time_days <= 365
), demands AS (
  SELECT s.product_id, s.location_id, s.first_day, coalesce(sum(d.qty), 0) AS demand
  FROM periods s JOIN pairs p USING (product_id, location_id)
  LEFT JOIN days d ON d.product_id = s.product_id AND d.location_id = s.location_id AND d.day BETWEEN s.first_day AND s.first_day + p.lead_time_days - 1
  GROUP BY 1, 2, 3
), ranked AS (
  SELECT product_id, location_id, demand, row_number() OVER (PARTITION BY product_id, location_id ORDER BY demand) AS place,
         count(*) OVER (PARTITION BY product_id, location_id) AS n FROM demands
), levels AS (
  SELECT product_id, location_id, CAST(sum(demand) AS DOUBLE) / count(*) AS mean_demand,
         CAST(min(demand) FILTER (place * 100 >= n * 95) AS DECIMAL(15,2)) AS high_demand FROM ranked GROUP BY 1, 2
)
SELECT product_id, location_id, lead_time_days, mean_demand, high_demand,
       CASE WHEN mean_demand IS NOT NULL THEN greatest(CAST(high_demand AS DOUBLE) - mean_demand, 0) END AS safety_stock
FROM pairs LEFT JOIN levels USING (product_id, location_id)"""

LEDGER_ORDER_AUDIT_SQL = CLEANED_VIEWS + """
, documents AS (
  SELECT 'sales_order' AS ref_order_type, l.order_id AS ref_order_id, l.product_id, o.location_id, -l.qty_fulfilled AS qty
  FROM d_lines l JOIN d_orders o USING (order_id) WHERE l.qty_fulfilled > 0
  UNION ALL
  SELECT 'purchase_order', l.po_id, l.product_id, o.location_id, l.qty_received
  FROM d_plines l JOIN d_pos o USING (po_id) WHERE l.qty_received > 0 AND o.actual_delivery IS NOT NULL
), d AS (SELECT ref_order_type, ref_order_id, product_id, location_id, sum(qty) AS q FROM documents GROUP BY ALL),
m AS (SELECT ref_order_type, ref_order_id, product_id, location_id, sum(coalesce(qty_delta, 0)) AS q
      FROM d_moves WHERE ref_order_id IS NOT NULL GROUP BY ALL)
SELECT coalesce(d.ref_order_type, m.ref_order_type) AS ref_order_type, coalesce(d.ref_order_id, m.ref_order_id) AS ref_order_id,
       coalesce(d.product_id, m.product_id) AS product_id, coalesce(d.location_id, m.location_id) AS location_id,
       CAST(d.q AS DECIMAL(15,2)) AS document_qty, CAST(m.q AS DECIMAL(15,2)) AS ledger_qty,
       CAST(coalesce(d.q, 0) - coalesce(m.q, 0) AS DECIMAL(15,2)) AS difference
FROM d FULL JOIN m ON d.ref_order_type IS NOT DISTINCT FROM m.ref_order_type AND d.ref_order_id = m.ref_order_id
     AND d.product_id = m.product_id AND d.location_id = m.location_id
WHERE d.q IS DISTINCT FROM m.q"""

_VERSION_COLUMNS = """sku, product_name, category, subcategory, brand, unit_of_measure, unit_weight_kg, unit_price_eur,
       lead_time_days, min_order_qty, is_active, created_at"""

PRODUCT_HISTORY_SQL = CLEANED_VIEWS + f"""
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id, updated_at ORDER BY raw_file_path DESC, unit_price_eur NULLS LAST,
           sku NULLS LAST, product_name NULLS LAST, category NULLS LAST, subcategory NULLS LAST, brand NULLS LAST) AS place
  FROM c_products
)
SELECT product_id, updated_at AS valid_from, lead(updated_at) OVER later AS valid_to, lead(updated_at) OVER later IS NULL AS is_current,
       {_VERSION_COLUMNS}
FROM ranked WHERE place = 1 WINDOW later AS (PARTITION BY product_id ORDER BY updated_at)"""

DUCKDB_SQL = {
    "ledger_order_audit": LEDGER_ORDER_AUDIT_SQL,
    "product_history": PRODUCT_HISTORY_SQL,
    "gross_margin": GROSS_MARGIN_SQL,
    "stock_age": STOCK_AGE_SQL,
    "allocate_open_orders": ALLOCATE_OPEN_ORDERS_SQL,
    "abc_classification": ABC_CLASSIFICATION_SQL,
    "safety_stock": SAFETY_STOCK_SQL,
    "clean_sales_orders": CLEAN_SALES_ORDERS_SQL,
    "clean_sales_lines": CLEAN_SALES_LINES_SQL,
    "clean_purchase_orders": CLEAN_PURCHASE_ORDERS_SQL,
    "clean_movements": CLEAN_MOVEMENTS_SQL,
    "demand": DEMAND_SQL,
    "demand_shortage": DEMAND_SHORTAGE_SQL,
    "channel_monthly_revenue": CHANNEL_MONTHLY_REVENUE_SQL,
    "daily_stock": DAILY_STOCK_SQL,
    "check_negative_stock": CHECK_NEGATIVE_STOCK_SQL,
    "monthly_movement_summary": MONTHLY_MOVEMENT_SUMMARY_SQL,
    "partial_deliveries": PARTIAL_DELIVERIES_SQL,
    "actual_lead_time": ACTUAL_LEAD_TIME_SQL,
    "check_line_total": CHECK_LINE_TOTAL_SQL,
    "order_total_check": ORDER_TOTAL_CHECK_SQL,
    "overdue_purchases": OVERDUE_PURCHASES_SQL,
    "sale_movements": SALE_MOVEMENTS_SQL,
    "clean_locations": CLEAN_LOCATIONS_SQL,
    "clean_customers": CLEAN_CUSTOMERS_SQL,
    "clean_suppliers": CLEAN_SUPPLIERS_SQL,
    "clean_products": CLEAN_PRODUCTS_SQL,
    "clean_product_suppliers": CLEAN_PRODUCT_SUPPLIERS_SQL,
    "clean_inventory": CLEAN_INVENTORY_SQL,
    "clean_purchase_lines": CLEAN_PURCHASE_LINES_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_location": DIM_LOCATION_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_supplier": DIM_SUPPLIER_SQL,
    "dim_sales_channel": DIM_SALES_CHANNEL_SQL,
    "dim_sales_status": DIM_SALES_STATUS_SQL,
    "dim_purchase_status": DIM_PURCHASE_STATUS_SQL,
    "preferred_supplier": PREFERRED_SUPPLIER_SQL,
    "supplier_cost_spread": SUPPLIER_COST_SPREAD_SQL,
    "effective_lead_time": EFFECTIVE_LEAD_TIME_SQL,
    "active_locations": ACTIVE_LOCATIONS_SQL,
    "monthly_category_demand": MONTHLY_CATEGORY_DEMAND_SQL,
    "historical_revenue": HISTORICAL_REVENUE_SQL,
    "demand_by_segment": DEMAND_BY_SEGMENT_SQL,
    "region_monthly_revenue": REGION_MONTHLY_REVENUE_SQL,
    "inventory_latest_state": INVENTORY_LATEST_STATE_SQL,
    "stock_reconciliation": STOCK_RECONCILIATION_SQL,
    "stock_cover_days": STOCK_COVER_DAYS_SQL,
    "reorder_point": REORDER_POINT_SQL,
    "replenishment": REPLENISHMENT_SQL,
    "open_purchase_quantity": OPEN_PURCHASE_QUANTITY_SQL,
    "supplier_performance": SUPPLIER_PERFORMANCE_SQL,
    "check_delivery_order": CHECK_DELIVERY_ORDER_SQL,
    "check_over_fulfilled": CHECK_OVER_FULFILLED_SQL,
    "check_over_received": CHECK_OVER_RECEIVED_SQL,
    "check_range": CHECK_RANGE_SQL,
    "check_domain": CHECK_DOMAIN_SQL,
    "opening_movements": OPENING_MOVEMENTS_SQL,
    "receipt_movements": RECEIPT_MOVEMENTS_SQL,
    "fact_inventory_snapshot": FACT_INVENTORY_SNAPSHOT_SQL,
    "group_code": GROUP_CODE_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "duplicate_rows": DUPLICATE_ROWS_SQL,
    "reject_summary": REJECT_SUMMARY_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_foreign_key": CHECK_FOREIGN_KEY_SQL,
    "conform_schema": CONFORM_SCHEMA_SQL,
    "check_inactive_products": CHECK_INACTIVE_PRODUCTS_SQL,
    "daily_stock_filled": DAILY_STOCK_FILLED_SQL,
    "product_current_state": PRODUCT_CURRENT_STATE_SQL,
    "fact_sales_line": FACT_SALES_LINE_SQL,
    "fact_purchase_line": FACT_PURCHASE_LINE_SQL,
    "movement_ledger": MOVEMENT_LEDGER_SQL,
    "stream_stock_balance": STREAM_STOCK_BALANCE_SQL,
}
