"""Conversation-log jobs over the chat message table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockscope.operators import figures
from stockscope.operators import messages as ms
from stockscope.operators import missing_data
from stockscope.plans.shared import reuse
from stockscope.sources.tables import read_table, write_table

TRANSCRIPTS_TABLE = "transcripts"
EVAL_TABLE = "evaluation_examples"
# System message put in front of every conversation.
DEFAULT_SYSTEM_PROMPT = "Answer with a bolded verdict first."


def current(spark: SparkSession, root: str) -> DataFrame:
    """The current messages of every conversation (reused within a session)."""
    return reuse(spark, root, "current_messages", ("chat_messages",),
                 lambda: ms.merge_messages(read_table(spark, root, "chat_messages")))


def merge_messages(spark: SparkSession, root: str) -> DataFrame:
    return current(spark, root)


def render_tool_calls(spark: SparkSession, root: str) -> DataFrame:
    return ms.render_tool_calls(current(spark, root))


def render_tool_results(spark: SparkSession, root: str) -> DataFrame:
    return ms.render_tool_results(current(spark, root))


def render_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Render every conversation and replace the transcripts table."""
    return write_table(ms.render_transcripts(current(spark, root)), TRANSCRIPTS_TABLE)


def extract_tool_blocks(spark: SparkSession, root: str) -> DataFrame:
    return ms.extract_tool_blocks(current(spark, root))


def pair_calls_results(spark: SparkSession, root: str) -> DataFrame:
    return ms.pair_calls_results(current(spark, root))


def conversation_status(spark: SparkSession, root: str) -> DataFrame:
    return ms.conversation_status(current(spark, root))


def prepend_system_prompt(spark: SparkSession, root: str, prompt: str = DEFAULT_SYSTEM_PROMPT) -> DataFrame:
    return ms.prepend_system_prompt(current(spark, root), prompt)


def conversation_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return ms.conversation_verdicts(current(spark, root))


def build_eval_set(spark: SparkSession, root: str) -> DataFrame:
    """Build one example per user turn and replace the evaluation table."""
    return write_table(ms.build_eval_set(current(spark, root)), EVAL_TABLE)


def evaluate_responses(spark: SparkSession, root: str) -> DataFrame:
    return ms.evaluate_responses(current(spark, root))


def score_expected_responses(spark: SparkSession, root: str) -> DataFrame:
    """Score logged responses that were corrected later against their corrections."""
    return ms.score_responses(ms.corrected_responses(read_table(spark, root, "chat_messages"), current(spark, root)))


def eval_pass_rates(spark: SparkSession, root: str) -> DataFrame:
    return ms.eval_pass_rates(ms.evaluate_responses(current(spark, root)))


def tool_usage_by_name(spark: SparkSession, root: str) -> DataFrame:
    return ms.tool_usage_by_name(current(spark, root))


def tool_latency(spark: SparkSession, root: str) -> DataFrame:
    return ms.tool_latency(current(spark, root))


def check_quoted_figures(spark: SparkSession, root: str) -> DataFrame:
    return figures.check_quoted_figures(current(spark, root))


def unstated_missing_data(spark: SparkSession, root: str) -> DataFrame:
    return missing_data.unstated_missing_data(current(spark, root))
