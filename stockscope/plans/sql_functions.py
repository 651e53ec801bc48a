"""The agent's four tools as SQL functions, served from landed tables.

* ``get_hist_closing_price(stock_ticker, yr_duration)`` -- table function of
  (Date, Close, Volume) over the trailing ``400 * yr_duration`` days ending at
  an ``as_of`` bound when the function is registered;
* ``cust_investment_pref(customerID)`` -- table function of a customer's
  profile rows in the tool's declared column types;
* ``finance_stock_quote(query)`` -- scalar function: the newest landed quote
  object of a ticker as JSON text;
* ``finance_insight_api(query)`` -- scalar function: a JSON list with the
  first report summary of one provider from the newest landed insight fetch.

``register_*`` make temporary functions over temporary views of the landed data;
``drop_tool_functions`` removes them.  ``publish_tool_functions`` stores the data
as tables and makes catalog functions over them, which outlive the session and
describe their parameters.  No function makes a network call.
"""

from __future__ import annotations

import datetime as dt
import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockscope.operators.history import DAYS_PER_YEAR, MAX_LOOKBACK_DAYS
from stockscope.plans import market
from stockscope.plans import prices as price_jobs
from stockscope.sources import payloads as pl
from stockscope.sources import profiles as pr
from stockscope.sources.tables import read_table, write_table

AS_OF = "2024-06-28"
TICKERS_VIEW = "stockscope_security_tickers"


class ToolFunction(NamedTuple):
    """A SQL function over one source: ``signature`` with a comment per parameter, result, comment and body."""

    source: str
    signature: str
    returns: str
    comment: str
    body: str


TOOL_FUNCTIONS = {
    "get_hist_closing_price": ToolFunction(
        "prices",
        "stock_ticker STRING COMMENT 'Ticker of the stock in capital letters, such as QVRN; company names are not understood.', "
        "yr_duration BIGINT COMMENT 'How many years of history to return, counted back from the newest day; 0 for that day alone.'",
        "TABLE (Date DATE, Close DECIMAL(18,6), Volume BIGINT)",
        "Daily close and volume of a ticker over its trailing years, oldest first.",
        """SELECT trade_date AS Date, close_price AS Close, volume AS Volume FROM {source}
           WHERE ticker = stock_ticker AND trade_date <= DATE'{as_of}' AND trade_date >= date_sub(DATE'{as_of}',
               CAST(least(greatest(yr_duration, 0), {max_days}) * {days_per_year} AS INT))
           ORDER BY trade_date"""),
    "cust_investment_pref": ToolFunction(
        "profiles",
        "customerID BIGINT COMMENT 'Number of the customer, as stated in the question; never guess one.'",
        """TABLE (customer_id BIGINT, age BIGINT, gender STRING, income_range STRING,
                  risk_tolerance STRING, investment_horizon STRING, investment_goals STRING,
                  preferred_industries STRING, preferred_stock_types STRING,
                  average_investment_amount DOUBLE, trading_frequency BIGINT, holding_period BIGINT,
                  historical_performance DOUBLE, special_requirements STRING)""",
        "Investment preferences of a customer in the declared types of the tool.",
        "SELECT * FROM {source} WHERE customer_id = customerID"),
    "finance_stock_quote": ToolFunction(
        "quotes",
        "query STRING COMMENT 'Ticker of one stock in capital letters.'",
        "STRING", "Newest landed quote of a ticker as JSON text.",
        "(SELECT max_by(quote_json, struct(fetched_at, fetch_id, -position)) FROM {source} WHERE symbol = query)"),
    "finance_insight_api": ToolFunction(
        "insights",
        "query STRING COMMENT 'Ticker of one stock in capital letters.'",
        "STRING", "Summary of the first report of one provider in the newest landed insight fetch, as a JSON list.",
        """(SELECT max_by(CASE WHEN summary IS NULL THEN '[]' ELSE to_json(array(summary)) END, struct(fetched_at, fetch_id))
            FROM {source} i WHERE i.query = finance_insight_api.query)"""),
}


def _create_function(spark: SparkSession, name: str, source: str, temporary: bool, as_of: str = AS_OF,
                     days_per_year: int = DAYS_PER_YEAR) -> None:
    dt.date.fromisoformat(as_of)
    function = TOOL_FUNCTIONS[name]
    body = function.body.format(source=source, as_of=as_of, days_per_year=days_per_year, max_days=MAX_LOOKBACK_DAYS // days_per_year)
    spark.sql(f"""CREATE OR REPLACE {"TEMPORARY " * temporary}FUNCTION {name}({function.signature})
                  RETURNS {function.returns} COMMENT '{function.comment}' RETURN {body}""")


def _source_data(spark: SparkSession, root: str, source: str) -> DataFrame:
    """What the functions over ``source`` read."""
    if source == "prices":
        return price_jobs.stored(spark, root).select("ticker", "trade_date", "close_price", "volume")
    if source == "profiles":
        return pr.declared_profiles(read_table(spark, root, "customer_profiles"))
    if source == "quotes":
        return pl.flatten_quotes(market.classified(spark, root)).select("symbol", "fetch_id", "fetched_at", "position", "quote_json")
    return pl.first_provider_report(market.classified(spark, root), pl.DEFAULT_PROVIDER).select(
        "query", "fetch_id", "fetched_at", "summary")


def register_tool_function(spark: SparkSession, root: str, name: str, as_of: str = AS_OF) -> str:
    """Make one tool function for this session; returns the view that it reads."""
    source = TOOL_FUNCTIONS[name].source
    view = f"stockscope_tool_{source}"
    _source_data(spark, root, source).createOrReplaceTempView(view)
    _create_function(spark, name, view, temporary=True, as_of=as_of)
    return view


def register_tool_functions(spark: SparkSession, root: str, as_of: str = AS_OF) -> None:
    """Make all four tool functions for this session, over the tables under ``root``."""
    for name in TOOL_FUNCTIONS:
        register_tool_function(spark, root, name, as_of)


def drop_tool_functions(spark: SparkSession, temporary: bool = True) -> None:
    """Drop this session's tool functions, or the published ones, where they exist."""
    for name in TOOL_FUNCTIONS:
        spark.sql(f"DROP {'TEMPORARY ' * temporary}FUNCTION IF EXISTS {name}")


def described_parameters(spark: SparkSession, name: str) -> list[tuple[str, str, str | None]]:
    """Name, type and comment of a published function's parameters, as the catalog has them."""
    lines = [row[0] for row in spark.sql(f"DESCRIBE FUNCTION EXTENDED {name}").collect()]
    stored = json.loads(next(line for line in lines if line.startswith("Usage: ")).removeprefix("Usage: "))
    fields = StructType.fromDDL(stored["sqlFunction.inputParam"]).fields
    return [(field.name, field.dataType.simpleString().upper(), field.metadata.get("comment")) for field in fields]


# ---------------------------------------------------------------- jobs

TEST_CALLS = {"get_hist_closing_price": "* FROM get_hist_closing_price('QVRN', 1)", "cust_investment_pref": "* FROM cust_investment_pref(1010)",
              "finance_stock_quote": "finance_stock_quote('QVRN')", "finance_insight_api": "finance_insight_api('QVRN')"}


def publish_tool_functions(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Store what the four functions read and publish them in the catalog; publishing again replaces both.

    Prices are stored by ticker and day, so a call reads only the files of its
    ticker.  Returns what a new session finds: one row per parameter with its
    comment, and how many rows a test call gives.
    """
    order = {"prices": ["ticker", "trade_date"], "profiles": ["customer_id"], "quotes": ["symbol"], "insights": ["query"]}
    for name, function in TOOL_FUNCTIONS.items():
        table, keys = f"tool_{function.source}", order[function.source]
        write_table(_source_data(spark, root, function.source).repartitionByRange(*keys).sortWithinPartitions(*keys), table)
        _create_function(spark, name, table, temporary=False, as_of=as_of)
    later = spark.newSession()
    rows = []
    for name, call in TEST_CALLS.items():
        n_rows = later.sql(f"SELECT {call}").count()
        rows += [(name, position, *parameter, n_rows) for position, parameter in enumerate(described_parameters(later, name))]
    return spark.createDataFrame(rows, "function_name string, position int, parameter_name string, data_type string, "
                                       "comment string, n_rows bigint")


def hist_closing_price(spark: SparkSession, root: str, ticker: str = "QVRN", years: int = 1, as_of: str = AS_OF) -> DataFrame:
    """Call the registered history table function, as the agent's history tool does."""
    register_tool_function(spark, root, "get_hist_closing_price", as_of)
    return spark.sql("SELECT * FROM get_hist_closing_price(:ticker, :years) ORDER BY Date",
                     args={"ticker": ticker, "years": years})


def cust_investment_pref(spark: SparkSession, root: str, customer_id: int = 1010) -> DataFrame:
    register_tool_function(spark, root, "cust_investment_pref")
    return spark.sql("SELECT * FROM cust_investment_pref(:cid)", args={"cid": customer_id})


def _with_tickers(spark: SparkSession, root: str) -> None:
    read_table(spark, root, "securities").select("ticker").where(F.col("ticker").isNotNull()).distinct() \
        .createOrReplaceTempView(TICKERS_VIEW)


def finance_stock_quote(spark: SparkSession, root: str) -> DataFrame:
    """The quote function evaluated for every distinct securities ticker."""
    quotes = register_tool_function(spark, root, "finance_stock_quote")
    _with_tickers(spark, root)
    return spark.sql(f"""
        SELECT t.ticker, l.fetch_id, finance_stock_quote(t.ticker) AS quote_json
        FROM {TICKERS_VIEW} t
        LEFT JOIN (SELECT symbol, max_by(fetch_id, struct(fetched_at, fetch_id, -position)) AS fetch_id
                   FROM {quotes} GROUP BY symbol) l ON l.symbol = t.ticker
    """)


def finance_insight_api(spark: SparkSession, root: str) -> DataFrame:
    """The insight function evaluated for every distinct securities ticker."""
    insights = register_tool_function(spark, root, "finance_insight_api")
    _with_tickers(spark, root)
    return spark.sql(f"""
        SELECT t.ticker, l.fetch_id, finance_insight_api(t.ticker) AS output
        FROM {TICKERS_VIEW} t
        LEFT JOIN (SELECT query, max_by(fetch_id, struct(fetched_at, fetch_id)) AS fetch_id
                   FROM {insights} GROUP BY query) l ON l.query = t.ticker
    """)
