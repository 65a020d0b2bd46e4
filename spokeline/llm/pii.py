"""Personal data in whole texts, found by form and then by context.

Four kinds have a form that can be checked: e-mail and IP addresses, card numbers and phone
numbers. They are the seeds. The word before a seed is a pattern; over all texts, patterns and
the tokens that follow them make a graph, in which a token is as credible as its patterns and
a pattern as credible as its tokens. After a few rounds, tokens after credible patterns are
personal data too, whatever their form, as in "passport: X12-99".

Everything is DataFrame functions. Expressions never repeat a group without bound, since
Java's matcher would recurse on long texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
OTHER = "other"

_LOCAL = "[A-Za-z0-9._%+-]"
#: A run of local characters is tried once, from its start or from the end of the match before.
EMAIL = rf"(?:(?<!{_LOCAL})|\G){_LOCAL}+@[A-Za-z0-9-]+\.[A-Za-z0-9.-]+"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9][0-9 -]*[0-9]"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: A word and, not consumed, the token with a digit or an at sign after it.
CONTEXT = r"(?<!\S)(\S{1,40})\s{1,3}(?=(\+[0-9][ ().0-9-]+[0-9]|[^\s0-9@]*+[0-9@]\S*))"
#: The same, where the token ends at white space.
FOLLOWED = r"(?<!\S)(\S{1,40})\s{1,3}(?=([^\s0-9@]*+[0-9@]\S*))"
#: What every such token holds. Texts without it are not searched for contexts, which takes far longer.
MARKED = "[0-9@]"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), where the value is worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _hits(text: Column, pattern: str) -> Column:
    """start, end (in characters) and hit of all matches from left to right."""
    step = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,hit:string>>").alias("spans"))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["hit"].alias("hit"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def spans(found: Column) -> Column:
        pairs = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found,
                           lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
        return F.when(F.size(found) > 0, F.aggregate(pairs, step, add)["spans"]).otherwise(step["spans"])

    return _once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans)


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _luhn(hit: Column) -> Column:
    """13 to 19 digits whose weighted sum ends in 0."""
    def passes(back: Column) -> Column:
        def weighted(i: Column) -> Column:
            digit = F.substr(back, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
            return digit - F.when(digit > 9, 9).otherwise(0)

        n = F.char_length(back)
        total = F.aggregate(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), F.lit(0), lambda s, i: s + weighted(i))
        return F.when(n.between(13, 19), total % 10 == 0).otherwise(False)

    return _once(F.reverse(_digits(hit)), passes)


def base_spans(text: Column) -> dict[str, Column]:
    """Checked spans per kind, as arrays of (start, end, hit). text must not be null."""
    # Dots that can't part a domain become a character that a domain can't hold; a local part may.
    domains = F.regexp_replace(text, r"\.(?![A-Za-z0-9-])|(?<![A-Za-z0-9-])\.", "%")
    # Of the separators near digits, those that don't stand singly between two end a number.
    numbers = F.regexp_replace(text, r"(?<=[0-9])[ -](?![0-9])|(?<![0-9])[ -](?=[0-9])", "\n")
    none = F.array().cast("array<struct<start:int,end:int,hit:string>>")
    small = lambda hit: F.forall(F.split(hit, r"\."), lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False)))
    digits = F.rlike(text, F.lit("[0-9]"))
    return {
        "email": F.when(F.contains(text, F.lit("@")), _once(domains, lambda t: _hits(t, EMAIL))).otherwise(none),
        "ip": F.when(digits, F.filter(_hits(text, IP), lambda s: small(s["hit"]))).otherwise(none),
        "card": F.when(digits, F.filter(_once(numbers, lambda t: _hits(t, CARD)), lambda s: _luhn(s["hit"]))).otherwise(none),
        "phone": F.when(F.contains(text, F.lit("+")), F.filter(
            _hits(text, PHONE), lambda s: F.char_length(_digits(s["hit"])).between(9, 15))).otherwise(none),
    }


def learn_contexts(docs: DataFrame, rounds: int = 3, credible: float = 0.8) -> DataFrame:
    """All words (column word, lower case) after which personal data stands.

    A pattern's credit is the sum of its tokens' credit over their number and one, so that a
    pattern needs several seeds; a seed's credit is 1, any other token's the mean of its patterns'.
    """
    text = F.coalesce("text", F.lit(""))
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(CONTEXT), F.lit(1)).alias("w"),
                         F.regexp_extract_all(text, F.lit(CONTEXT), F.lit(2)).alias("t"))
    near = docs.where(F.rlike(text, F.lit(MARKED))).select(F.explode(pairs).alias("p")).select(F.lower("p.w").alias("word"), F.col("p.t").alias("token"))
    edges = near.groupBy("word", "token").agg(F.count("*").alias("n"))
    seed = F.exists(F.concat(*base_spans(F.col("token")).values()), lambda s: s["end"] > 0)
    edges = stored(edges.withColumn("seed", seed), "pii-contexts")
    open_edges = edges.where(~F.col("seed"))
    credit = open_edges.select("token").distinct().withColumn("credit", F.lit(0.0))
    seeds = edges.groupBy("word").agg(F.sum(F.when(F.col("seed"), F.col("n")).otherwise(0)).alias("seeds"), F.sum("n").alias("n"))
    seeds = stored(seeds.where("seeds > 1"), "pii-patterns")
    for _ in range(rounds):
        more = open_edges.join(credit, "token").groupBy("word").agg(F.sum(F.col("n") * F.col("credit")).alias("more"))
        patterns = stored(seeds.join(more, "word", "left").select(
            "word", "seeds", ((F.col("seeds") + F.coalesce("more", F.lit(0.0))) / (F.col("n") + 1)).alias("credit")), "pii-patterns")
        credit = open_edges.join(patterns, "word", "left").groupBy("token").agg(
            (F.sum(F.col("n") * F.coalesce("credit", F.lit(0.0))) / F.sum("n")).alias("credit"))
    # Only patterns that some token without a known form follows can find anything.
    return stored(patterns.where(F.col("credit") >= credible).join(open_edges, "word", "left_semi").select("word"), "pii-credible")


def _named(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def personal_spans(text: Column) -> Column:
    """The checked spans of a text as an array of (kind, start, end), by kind, then by start. A null text is empty."""
    return F.concat(*[_named(k, s) for k, s in base_spans(F.coalesce(text, F.lit(""))).items()])


def with_personal_spans(docs: DataFrame, contexts: DataFrame, name: str) -> DataFrame:
    """Documents (doc_id, text) with the spans of all personal data in the column `name`.

    contexts: words (column word) after which personal data stands, of any number. Spans found
    by context come last and never overlap a checked one.
    """
    if contexts.isEmpty():
        return docs.withColumn(name, personal_spans(F.col("text")))
    text = F.coalesce("text", F.lit(""))
    # Equal texts have equal spans; the id only keeps many copies of a text apart.
    keyed = docs.withColumn("_key", F.concat(F.sha2(text, 256), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))))
    followed = F.zip_with(_hits(text, FOLLOWED), F.regexp_extract_all(text, F.lit(FOLLOWED), F.lit(2)), lambda h, token: F.struct(
        F.lower(F.regexp_extract(h["hit"], r"\A(\S+)", 1)).alias("word"), h["end"].alias("start"), (h["end"] + F.char_length(token)).alias("end")))
    tokens = (keyed.where(F.rlike(text, F.lit(MARKED))).select("_key", F.explode(followed).alias("t")).select("_key", "t.*").join(contexts, "word", "left_semi")
              .groupBy("_key").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("_tokens")))
    # The checked spans are a column of their own, so that they are found once, not for each token.
    found = keyed.join(tokens, "_key", "left").withColumn(name, personal_spans(F.col("text")))
    new = F.filter("_tokens", lambda t: ~F.exists(name, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    return found.withColumn(name, F.when(F.col("_tokens").isNull(), F.col(name)).otherwise(F.concat(name, _named(OTHER, new)))).drop("_key", "_tokens")


def written(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans by the first's."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(done: Column, s: Column) -> Column:
        new = F.concat(done["out"], F.substr(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0))), F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] >= done["at"], new).otherwise(done["out"]).alias("out"))

    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(ordered, start, add, lambda d: F.concat(d["out"], F.substr(text, d["at"] + 1, F.char_length(text)))))
