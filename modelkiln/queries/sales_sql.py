"""DuckDB SQL for sales features and fitted preprocessing parameters."""


def _parse_number(column: str, alias: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast({column} AS DOUBLE)"
    return f"if(regexp_full_match({column}, '{pattern}') AND isfinite({value}), {value}, NULL) {alias}"


def _dummy(column: str) -> str:
    reference_level = f"(SELECT min({column}) FROM recent WHERE {column} != '')"
    known_levels = f"(SELECT {column} FROM recent)"
    return f"if({column} > {reference_level} AND {column} IN {known_levels}, '{column}_' || {column}, NULL)"


_JOINED = f"""
joined AS (
    SELECT sale_id, purchase_date AT TIME ZONE 'UTC' AS purchased, s.age, gender, location,
        category, is_returned, if(isnan(amount), NULL, amount) AS amount,
        if(isnan(discount), NULL, discount) AS discount,
        {_parse_number("c.age", "age_customer")}, {_parse_number("c.household_size", "household_size")},
        {_parse_number("c.annual_income", "annual_income")},
        {_parse_number("c.tenure_months", "tenure_months")}, {_parse_number("p.list_price", "list_price")},
        {_parse_number("p.weight_kg", "weight_kg")}, {_parse_number("p.rating", "rating")}
    FROM sales_data s
    LEFT JOIN customer_demographics c USING (customer_id)
    LEFT JOIN product_features p USING (product_id)
)"""

ALL_SALES_FEATURES = f"""
WITH {_JOINED}, recent AS (FROM joined WHERE purchased >= '2025-02-14')
SELECT sale_id, amount, coalesce(discount, 0) AS discount,
    coalesce(age, (SELECT median(age) FROM recent))::DOUBLE AS age,
    (isodow(purchased) - 1)::INT AS day_of_week, month(purchased)::INT AS month,
    age_customer, household_size, annual_income, tenure_months, list_price, weight_kg, rating,
    list_filter(levels, lambda level: level IS NOT NULL) AS dummies,
    if(amount > (SELECT quantile_cont(amount, 0.8) FROM recent), 1, 0) AS high_value_customer,
    coalesce(is_returned, 0) AS is_returned
FROM (
    SELECT *, [{_dummy("gender")}, {_dummy("location")}, {_dummy("category")}] AS levels
    FROM joined
)"""

RECENT_SALES_FEATURES = f"{ALL_SALES_FEATURES} WHERE purchased >= '2025-02-14'"

FITS_BY_RUN_DATE = f"""
WITH {_JOINED},
windows AS (
    FROM (SELECT DISTINCT purchased::DATE + 1 AS run_date FROM joined)
    JOIN joined ON purchased >= run_date - 30 AND purchased < run_date
),
cutoffs AS (SELECT run_date, quantile_cont(amount, 0.8) AS amount_cutoff FROM windows GROUP BY ALL)
SELECT run_date, count(*) AS n_rows, count(*) FILTER (is_returned = 1) AS n_returned,
    median(age)::DOUBLE AS median_age, amount_cutoff,
    count(*) FILTER (amount > amount_cutoff) AS n_high_value
FROM windows JOIN cutoffs USING (run_date)
GROUP BY run_date, amount_cutoff"""

DUMMY_LEVELS = """
WITH cells AS (
    SELECT unnest(['gender', 'location', 'category']) AS column_name,
        unnest([gender, location, category]) AS level
    FROM sales_data WHERE purchase_date >= TIMESTAMPTZ '2025-02-14 00:00:00+00'
),
levels AS (
    SELECT column_name, level, count(*) AS n_rows,
        (row_number() OVER (PARTITION BY column_name ORDER BY level) - 1)::INT AS position
    FROM cells WHERE level != '' GROUP BY column_name, level
)
SELECT *, if(position > 0, column_name || '_' || level, NULL) AS dummy FROM levels"""
