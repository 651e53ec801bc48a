"""Questions that users ask in chats, as advice requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockscope.functions.parsing import utc_day
from stockscope.operators.requests import resolve_requests


def chat_questions(current: DataFrame, securities: DataFrame) -> DataFrame:
    """Every user message that names a security or states a customer id, as a request for one year of history.

    A question that names no security is about the stock of the conversation's
    previous question (``carried``), unless that one was ambiguous.  The customer id
    is never taken from another message.  Greetings and the like have no row.
    """
    asked = current.where("role = 'user'").select(
        F.concat_ws("/", "conv_id", "message_id").alias("request_id"), "conv_id", "message_id", "turn",
        F.col("logged_at").alias("submitted_at"), utc_day("logged_at").alias("as_of"), F.col("content").alias("question"),
        F.lit(1).alias("years"), F.lit(None).cast("bigint").alias("customer_id"), F.lit(None).cast("string").alias("ticker"))
    read = resolve_requests(asked, securities).select("request_id", "ticker", "ticker_source", "customer_id") \
        .where("ticker_source != 'none' OR customer_id IS NOT NULL")
    questions = asked.drop("ticker", "customer_id").join(read, "request_id")
    names_stock = F.col("ticker_source") != "none"
    so_far = Window.partitionBy("conv_id").orderBy("turn", "message_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    subject = F.last(F.when(names_stock, F.struct("ticker")), ignorenulls=True).over(so_far)["ticker"]
    return questions.withColumn("subject", subject).select(
        "request_id", "conv_id", "message_id", "customer_id", F.col("subject").alias("ticker"),
        (~names_stock & F.col("subject").isNotNull()).alias("carried"), "question", "years", "as_of", "submitted_at")
