"""Figures quoted in answers, looked up among the numbers that tools returned.

A quoted figure is rounded, so a tool's number supports it when it differs by at
most half a unit of the figure's last digit.  Instead of comparing all figures of
a conversation with all its numbers, every number is rounded to the units that the
conversation's figures use, and both sides meet on the rounded value.  Rounding
works on the digits as text, so it is exact for numbers of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockscope.operators.messages import extract_tool_blocks, final_answers

#: A dollar sign, a number with optional commas before groups of three, and what follows it: % or a unit word.
FIGURE = (r"(?i)(\$?)([0-9]+(?:,[0-9]{3}(?![0-9]))*(?:\.[0-9]+)?)"
          r"(?=(%| thousand| million| billion| trillion|))")
NUMBER = r"([0-9]+(?:\.[0-9]+)?)"
ZEROS = {" thousand": 3, " million": 6, " billion": 9, " trillion": 12}
WHOLE = "decimal(38,0)"


def quoted_figures(answers: DataFrame) -> DataFrame:
    """``conv_id``, ``figure_no``, ``figure`` and the power of ten of its last digit (``unit``), with its ``digits``.

    A percentage has a second row whose unit is a hundredth of it, as tools may
    return the fraction.
    """
    found = F.arrays_zip(*[F.regexp_extract_all("answer", F.lit(FIGURE), group).alias(name)
                           for group, name in ((1, "dollar"), (2, "figure"), (3, "after"))])
    is_figure = F.filter(found, lambda x: x["figure"].rlike("[.,]") | (x["dollar"] == "$") | (x["after"] == "%"))
    rows = answers.select("conv_id", F.posexplode(is_figure).alias("figure_no", "f")).select("conv_id", "figure_no", "f.figure", "f.after")
    plain = F.replace("figure", F.lit(","), F.lit(""))
    decimals = F.length(F.split_part(plain, F.lit("."), F.lit(2)))
    zeros = F.lit(0)
    for word, power in ZEROS.items():
        zeros = F.when(F.lower("after") == word, power).otherwise(zeros)
    unit = zeros - decimals
    units = F.when(F.col("after") == "%", F.array(unit, unit - 2)).otherwise(F.array(unit))
    return rows.select("conv_id", "figure_no", "figure", F.explode(units).alias("unit"),
                       F.replace(plain, F.lit("."), F.lit("")).try_cast(WHOLE).alias("digits"))


def rounded(number: Column, unit: Column) -> Column:
    """The multiples of ``10 ** unit`` next to a plain decimal number given as text: one, or two if it is halfway."""
    whole, rest = F.split_part(number, F.lit("."), F.lit(1)), F.split_part(number, F.lit("."), F.lit(2))
    digits, point = F.concat(whole, rest), F.length(whole) - unit
    kept = F.when(point > 0, F.rpad(F.substring(digits, F.lit(1), point), point, F.lit("0"))).otherwise(F.lit("0"))
    cut = F.when(point >= 0, F.substring(digits, point + 1, F.length(digits))).otherwise(F.concat(F.repeat(F.lit("0"), -point), digits))
    below = kept.try_cast(WHOLE)
    above = (below + 1).cast(WHOLE)
    return F.when(cut.rlike("^50*$"), F.array(below, above)).when(cut.rlike("^[5-9]"), F.array(above)).otherwise(F.array(below))


def check_quoted_figures(current: DataFrame) -> DataFrame:
    """Whether each figure of a conversation's final answer occurs in its tool results up to there.

    A figure has a comma or a decimal point, follows ``$`` or precedes ``%``.  One row
    per figure, repeats included, as written without these signs.  Signs of numbers
    are ignored; unit words after a figure count for its last digit, too.
    """
    answers = final_answers(current)
    figures = quoted_figures(answers)
    inline = extract_tool_blocks(current).where("kind = 'result'").select("conv_id", "turn", "content")
    results = current.where("role = 'tool'").select("conv_id", "turn", "content").unionByName(inline)
    numbers = results.join(answers.select("conv_id", F.col("turn").alias("answer_turn")), "conv_id").where("turn <= answer_turn").select(
        "conv_id", F.explode(F.regexp_extract_all("content", F.lit(NUMBER), 1)).alias("number")).distinct()
    units = figures.select("conv_id", "unit").distinct()
    supported = numbers.join(units, "conv_id").select("conv_id", "unit", F.explode(rounded(F.col("number"), F.col("unit"))).alias("digits")) \
        .distinct().withColumn("found", F.lit(True))
    return figures.join(supported, ["conv_id", "unit", "digits"], "left").groupBy("conv_id", "figure_no", "figure").agg(
        F.coalesce(F.bool_or("found"), F.lit(False)).alias("in_tools"))
