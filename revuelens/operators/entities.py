"""Named entities found in texts, by patterns of numbers and signs and by a gazetteer.

Each token is reduced to one character that says what patterns can see of it. The rules then
replace what they match in this short string, one after the other, so that a token taken by one
rule is out of reach for the next. Only tokens that are left are looked up in the gazetteer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revuelens.functions.text import LING_TOKEN, WHITESPACE

#: What a token looks like: a number, a time of day in one token, an ordinal number; these signs stand
#: for themselves. A blank before the character means white space before the token.
FORMS = {"n": r"^\p{Nd}+$", "t": r"(?i)^\p{Nd}+(am|pm)$", "o": r"(?i)^\p{Nd}+(st|nd|rd|th)$", "$": None, "%": None, ":": None,
         "/": None, ".": None}
#: In order: what is matched, and the mark that replaces it. A capital begins a span, dashes continue it.
RULES = [(r"\$n\.n", "M---"), (r"\$n", "M-"), (r"n\.n%", "P---"), ("n%", "P-"), ("n:n", "T--"), ("t", "T"), ("n/n", "D--"),
         ("o", "O"), ("n", "C")]
LABELS = {"M": "MONEY", "P": "PERCENT", "T": "TIME", "D": "DATE", "O": "ORDINAL", "C": "CARDINAL"}


def _form(piece: Column) -> Column:
    token = F.regexp_replace(piece, f"^[{WHITESPACE}]+", "")
    form = F.lit("w")
    for name, pattern in FORMS.items():
        form = F.when(token.rlike(pattern) if pattern else token == name, name).otherwise(form)
    return F.concat(F.when(piece == token, "").otherwise(" "), form)


def entity_spans(texts: DataFrame, key: str, gazetteer: DataFrame, text: str = "text") -> DataFrame:
    """One row per span: ``key``, ``start`` and ``end`` (positions of its first token, counted from 0, and after its
    last), ``label`` and ``span``, the text from first to last token.

    ``key`` tells the rows of ``texts`` apart. ``gazetteer`` has unique lower-case words in ``word`` and their
    ``entity``; the longest runs of tokens with one entity are a span each, white space between them or not.
    Spans of the patterns have none inside. Null and empty texts have no spans.
    """
    pieces = F.regexp_extract_all(F.col(text), F.lit(f"[{WHITESPACE}]*(?:{LING_TOKEN})"), F.lit(0))
    marks = F.array_join(F.transform(pieces, _form), "")
    for pattern, mark in RULES:
        marks = F.regexp_replace(marks, pattern, mark)
    marks = F.split(F.translate(marks, " ", ""), "")
    tokens = texts.select(key, F.posexplode(F.arrays_zip(pieces.alias("piece"), marks.alias("mark"))).alias("place", "token")).select(
        key, "place", "token.piece", "token.mark").where("piece is not null")
    tokens = tokens.select("*", F.when(F.col("mark").isin(*LABELS, "-"), None).otherwise(
        F.lower(F.regexp_replace("piece", f"^[{WHITESPACE}]+", ""))).alias("free"))
    names = gazetteer.where("entity is not null").select("word", "entity")
    found = tokens.join(names, F.col("free") == F.col("word"), "left").where(F.col("free").isNull() | F.col("entity").isNotNull())
    in_text = Window.partitionBy(key).orderBy("place")
    goes_on = (F.col("mark") == "-") | F.coalesce(
        (F.lag("entity").over(in_text) == F.col("entity")) & (F.lag("place").over(in_text) == F.col("place") - 1), F.lit(False))
    rule = F.create_map(*[F.lit(part) for pair in LABELS.items() for part in pair])
    found = found.withColumn("begins", (~goes_on).cast("int")).withColumn("number", F.sum("begins").over(in_text))
    piece = F.transform(F.sort_array(F.collect_list(F.struct("place", "piece"))), lambda token: token.piece)
    return found.groupBy(key, "number").agg(
        F.min("place").alias("start"), (F.max("place") + 1).alias("end"),
        F.max(F.coalesce("entity", F.try_element_at(rule, F.col("mark")))).alias("label"),
        F.regexp_replace(F.array_join(piece, ""), f"^[{WHITESPACE}]+", "").alias("span")).drop("number")
