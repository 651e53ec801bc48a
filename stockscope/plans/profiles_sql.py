"""DuckDB SQL stating what the profile jobs return, over the raw tables as views."""

PROFILE_COLUMNS_SQL = """customer_id, age, gender, income_range, risk_tolerance, investment_horizon, investment_goals,
       preferred_industries, preferred_stock_types, average_investment_amount, trading_frequency, holding_period,
       historical_performance, special_requirements"""

CUSTOMER_PROFILE_SQL = f"SELECT {PROFILE_COLUMNS_SQL} FROM customer_profiles WHERE customer_id = 1010"

DECLARED_PROFILES_SQL = r"""
SELECT customer_id, age, gender, income_range, risk_tolerance, investment_horizon, investment_goals,
       CASE WHEN preferred_industries IS NULL THEN NULL ELSE
         '[' || array_to_string(list_transform(preferred_industries, lambda x:
             CASE WHEN x IS NULL THEN 'None' WHEN contains(x, '''') THEN '"' || x || '"'
                  ELSE '''' || replace(x, '\', '\\') || '''' END), ', ') || ']' END AS preferred_industries,
       preferred_stock_types, average_investment_amount,
       CASE WHEN regexp_full_match(trim(trading_frequency), '[+-]?[0-9]+') THEN try_cast(trim(trading_frequency) AS BIGINT) END
         AS trading_frequency,
       CASE WHEN regexp_full_match(trim(holding_period), '[+-]?[0-9]+') THEN try_cast(trim(holding_period) AS BIGINT) END
         AS holding_period,
       CASE WHEN regexp_full_match(trim(historical_performance), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(trim(historical_performance) AS DOUBLE) END AS historical_performance,
       nullif(special_requirements, '') AS special_requirements
FROM customer_profiles
"""

CUST_INVESTMENT_PREF_SQL = f"SELECT * FROM ({DECLARED_PROFILES_SQL}) WHERE customer_id = 1010"

# Typed performance fields: numeric JSON values only.
_PERF = """
  CASE WHEN coalesce(json_valid(historical_performance), false) THEN
    CASE WHEN json_type(historical_performance) = 'OBJECT'
          AND json_type(historical_performance, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(historical_performance, '$.{f}') AS DOUBLE) END END"""

PROFILE_PERFORMANCE_SQL = f"""
SELECT customer_id, updated_at, {_PERF.format(f='avg_return')} AS avg_return,
       {_PERF.format(f='volatility')} AS volatility,
       CASE WHEN coalesce(json_valid(historical_performance), false)
            THEN json_type(historical_performance) = 'OBJECT' ELSE false END AS parsed
FROM customer_profiles
"""

LATEST_PROFILE_SQL = f"""
SELECT *, (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_profiles d WHERE d.customer_id = l.customer_id))
            AS n_versions
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn
                     FROM customer_profiles) WHERE rn = 1) l
"""

LAND_CUSTOMER_PROFILES_SQL = f"""
SELECT customer_id,
       CASE WHEN age BETWEEN 18 AND 75 THEN age END AS age,
       CASE lower(regexp_replace(gender, '\\s', '', 'g')) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' END
         AS gender,
       lower(trim(income_range)) AS income_range, lower(trim(risk_tolerance)) AS risk_tolerance,
       lower(trim(investment_horizon)) AS investment_horizon, lower(trim(investment_goals)) AS investment_goals,
       CASE WHEN preferred_industries IS NULL THEN NULL ELSE
         list_distinct_ordered END AS preferred_industries,
       lower(trim(preferred_stock_types)) AS preferred_stock_types, average_investment_amount,
       lower(trim(trading_frequency)) AS trading_frequency, lower(trim(holding_period)) AS holding_period,
       {_PERF.format(f='avg_return')} AS avg_return, {_PERF.format(f='volatility')} AS volatility,
       nullif(trim(special_requirements), '') AS special_requirements, updated_at, n_versions
FROM (SELECT *, list_filter(cleaned, lambda x, i: list_position(cleaned, x) = i) AS list_distinct_ordered
      FROM (SELECT *, list_filter(list_transform(preferred_industries, lambda x: lower(trim(x))),
                                  lambda x: x IN ('tech', 'healthcare', 'energy', 'finance', 'consumer goods'))
                        AS cleaned
            FROM ({LATEST_PROFILE_SQL})))
"""

ATTACH_PROFILES_SQL = f"""
SELECT r.request_id, r.customer_id,
       CASE WHEN r.customer_id IS NULL THEN 'generic' WHEN p.customer_id IS NULL THEN 'unknown'
            WHEN p.n_versions >= 2 THEN 'ambiguous' ELSE 'matched' END AS profile_status,
       coalesce(p.n_versions, 0) AS n_versions, p.risk_tolerance, p.preferred_industries, p.preferred_stock_types,
       p.updated_at AS profile_updated_at
FROM advice_requests r LEFT JOIN ({LATEST_PROFILE_SQL}) p ON p.customer_id = r.customer_id
"""

CUSTOMER_SEGMENT_CUBE_SQL = f"""
SELECT CASE WHEN grouping(risk_tolerance) = 1 THEN 'ALL' ELSE risk_tolerance END AS risk_tolerance,
       CASE WHEN grouping(investment_horizon) = 1 THEN 'ALL' ELSE investment_horizon END AS investment_horizon,
       CASE WHEN grouping(income_range) = 1 THEN 'ALL' ELSE income_range END AS income_range,
       count(*) AS n_customers, avg(average_investment_amount) AS avg_amount
FROM ({LAND_CUSTOMER_PROFILES_SQL})
GROUP BY CUBE (risk_tolerance, investment_horizon, income_range)
"""

INDUSTRY_PREFERENCE_COUNTS_SQL = f"""
SELECT industry, risk_tolerance, count(DISTINCT customer_id) AS n_customers
FROM (SELECT customer_id, risk_tolerance, unnest(preferred_industries) AS industry
      FROM ({LAND_CUSTOMER_PROFILES_SQL}))
GROUP BY industry, risk_tolerance
"""

PROFILE_CHANGE_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM customer_profiles),
m AS (SELECT *, lag(({PROFILE_COLUMNS_SQL})) OVER (PARTITION BY customer_id ORDER BY updated_at) AS prev,
             ({PROFILE_COLUMNS_SQL}) AS cur FROM d),
v AS (SELECT * FROM m WHERE prev IS NULL OR prev IS DISTINCT FROM cur)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version_no, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current,
       risk_tolerance, preferred_stock_types
FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
"""
