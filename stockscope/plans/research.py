"""Research retrieval jobs and the alias graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockscope.functions.jsontext import is_object, vpath, vtext, vtype
from stockscope.operators import graph
from stockscope.operators import retrieval as rt
from stockscope.plans import advice, conversations
from stockscope.sources.tables import read_table, write_table

DEDUPED_CORPUS_TABLE = "research_docs_deduped"


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "research_docs")


def _queries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_queries")


def retrieve_top_k(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return rt.retrieve_top_k(_queries(spark, root), _docs(spark, root), k)


def approx_top_k_retrieval(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return rt.approx_top_k(_queries(spark, root), _docs(spark, root), k)


def dedupe_research_docs(spark: SparkSession, root: str) -> DataFrame:
    """Group exact copies, write the de-duplicated corpus, return the copy groups."""
    docs = _docs(spark, root)
    groups = rt.dedupe_docs(docs)
    canonical = docs.join(groups.where(F.col("doc_id") == F.col("canonical_doc_id"))
                          .select("doc_id", "n_copies"), "doc_id")
    write_table(canonical, DEDUPED_CORPUS_TABLE)
    return groups


def latest_docs_for_requests(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return rt.latest_docs(advice.resolved(spark, root), _docs(spark, root), k)


def chat_tickers(current: DataFrame) -> DataFrame:
    """Per conversation: the stock of its first tool call whose arguments name one."""
    calls = current.select("conv_id", "turn", F.posexplode("tool_calls").alias("call_index", "c"))
    args = F.try_parse_json(F.col("c.arguments"))

    def arg(name):
        field = vpath(args, f"$.{name}")
        return F.when(vtype(field) == "STRING", vtext(field))

    named = calls.select("conv_id", "turn", "call_index",
                         F.when(is_object(args), F.coalesce(arg("stock_ticker"), arg("query"))).alias("ticker"))
    first = named.where(F.col("ticker").isNotNull()).groupBy("conv_id").agg(
        F.min(F.struct("turn", "call_index", "ticker")).alias("f"))
    return first.select("conv_id", F.col("f.ticker").alias("ticker"))


def conversation_context_retrieval(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    tickers = chat_tickers(conversations.current(spark, root))
    queries = _queries(spark, root).where(F.col("conv_id").isNotNull()).join(tickers, "conv_id")
    return rt.restricted_top_k(queries, _docs(spark, root), k)


def alias_components(spark: SparkSession, root: str) -> DataFrame:
    return graph.alias_components(read_table(spark, root, "securities"))
