"""Language identification that weighs text, declared language and address together."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoframe.llm.common import documents, map_slices, stored
from ecoframe.sources.tables import read_input

#: Hash buckets for sequences of three UTF-8 bytes.
BUCKETS = 1 << 15
#: About this many labelled texts per language train the text model.
TRAINING_TEXTS = 1000

# Neighbouring byte sequences overlap, so a text counts as fewer independent draws,
# and a long text no more than this many.
_DRAWS_PER_BYTE = 1 / 3
_MOST_DRAWS = 200
# How often a page declares its true language.
_DECLARED_RIGHT = 0.9
# Texts worth of the parent's distribution in a host's or suffix's prior.
_PRIOR_TEXTS = 10.0


def byte_sequences(text: str | None) -> np.ndarray:
    """Buckets of all three-byte sequences of a lower-cased text that hold a letter."""
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8) if text else np.empty(0, np.uint8)
    if len(raw) < 3:
        return np.empty(0, np.int64)
    letter = (raw >= 128) | ((raw >= 97) & (raw <= 122))
    b = np.where(letter, raw, 32).astype(np.int64)
    some = letter[:-2] | letter[1:-1] | letter[2:]
    return ((b[:-2] * 31337 + b[1:-1] * 257 + b[2:]) % BUCKETS)[some]


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for language, text in zip(batch["language"], batch["text"]):
            totals.setdefault(language, np.zeros(BUCKETS, np.int64))
            totals[language] += np.bincount(byte_sequences(text), minlength=BUCKETS)
    for language, counts in totals.items():
        some = np.flatnonzero(counts)
        yield pd.DataFrame({"language": language, "bucket": some, "n": counts[some]})


def train_text_model(labelled: DataFrame, text_col: str = "text", language_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each byte sequence in them.

    Fitted on about ``TRAINING_TEXTS`` whole texts of each language, chosen by
    hash. Rows without text or language are left out.
    """
    rows = labelled.select(F.col(language_col).alias("language"), F.col(text_col).alias("text")).dropna()
    sizes = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}  # one row per language
    if not sizes:
        return [], np.zeros((BUCKETS, 0))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, TRAINING_TEXTS / n))])
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("language")] * 1_000_000)
    counts = map_slices(sample, _counted, "language string, bucket long, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["language"].unique())
    table = np.full((BUCKETS, len(languages)), 0.5)
    table[counts["bucket"], np.searchsorted(languages, counts["language"])] += counts["n"]
    return languages, np.log(table / table.sum(axis=0))


def unknown_fit() -> np.ndarray:
    """Log-probability of each byte sequence in a text of no known language.

    All sequences of a-z and spaces are equally likely; those with other bytes
    are as likely as any bucket.
    """
    b = np.array([32, *range(97, 123)])
    table = np.full(BUCKETS, -math.log(BUCKETS))
    table[(b[:, None, None] * 31337 + b[:, None] * 257 + b) % BUCKETS] = -3 * math.log(len(b))
    return table


def _scored(model: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores, sizes = [], []
            for text in batch.pop("text"):
                found = byte_sequences(text)
                use = min(_MOST_DRAWS, len(found) * _DRAWS_PER_BYTE)
                counts = np.bincount(found, minlength=BUCKETS) if len(found) > BUCKETS else None
                total = model[found].sum(axis=0) if counts is None else counts @ model
                scores.append(total * (use / max(1, len(found))))
                sizes.append(len(found))
            yield batch.assign(fit=scores, n=sizes)

    return run


def _normalised(logs: Column) -> Column:
    """Probabilities from unscaled log-probabilities."""
    raised = F.transform(F.array(F.array_max(logs)), lambda top: F.transform(logs, lambda x: F.exp(x - top)))[0]
    total = F.aggregate(raised, F.lit(0.0), lambda a, b: a + b)
    return F.transform(F.array(total), lambda t: F.transform(raised, lambda x: x / t))[0]


def identified(
    docs: DataFrame,
    model: tuple[list[str], np.ndarray],
    id_col: str = "doc_id",
    text_col: str = "text",
    declared_col: str | None = None,
    address_col: str | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """The most probable language of each text, given all evidence about it.

    The evidence is the text's byte sequences, the language that its markup
    declares, and its address. Each host has a prior: the languages of its
    texts, smoothed by those of its address suffix (``de`` of ``a.de``), which
    in turn are smoothed by the whole corpus. Priors come from one grouped
    sum, and go back to the texts by a join on the host. Beside the languages
    of ``model`` stands an unknown one (see :func:`unknown_fit`), which
    explains random letters and languages outside the model better.

    Returns one row per input row: the id, ``language``, ``probability`` and
    ``accepted``. A text without letters, or whose best language stays below
    ``min_probability`` or the unknown one, has a null language and is not accepted. A missing
    or unknown declared language, or a missing address, is no evidence.
    """
    languages, table = model
    known = F.array(*[F.lit(x) for x in languages]).cast("array<string>")
    none = F.lit(None).cast("string")
    url = F.lower(F.col(address_col)) if address_col else none
    host = F.regexp_extract(url, r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/@]*@)?([^/:?#]*)", 1)
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        (F.lower(F.substring_index(F.col(declared_col), "-", 1)) if declared_col else none).alias("declared"),
        F.coalesce(host, F.lit("")).alias("host"),
    )
    if not languages:
        return rows.select(F.col("id").alias(id_col), none.alias("language"), F.lit(0.0).alias("probability"), F.lit(False).alias("accepted"))
    id_type = docs.schema[id_col].dataType.simpleString()
    scored = stored(map_slices(rows, _scored(np.column_stack([table, unknown_fit()])), f"id {id_type}, declared string, host string, fit array<double>, n long"), "language-fit")

    wrong = math.log((1 - _DECLARED_RIGHT) / max(1, len(languages) - 1))
    says = F.when(
        F.array_contains(known, F.col("declared")),
        F.concat(F.transform(known, lambda x: F.when(x == F.col("declared"), math.log(_DECLARED_RIGHT)).otherwise(wrong)), F.array(F.lit(-math.log(len(languages))))),
    ).otherwise(F.transform("fit", lambda _: F.lit(0.0)))
    scored = scored.withColumn("logs", F.zip_with("fit", says, lambda a, b: a + b)).withColumn("soft", _normalised(F.col("logs")))

    suffix = F.when(F.contains("host", F.lit(".")), F.substring_index("host", ".", -1)).otherwise("").alias("suffix")
    places = range(len(languages) + 1)  # the last is the unknown language
    hosts = scored.where("n > 0").groupBy("host").agg(*[F.sum(F.col("soft")[k]).alias(f"h{k}") for k in places]).withColumn("suffix", suffix)
    suffixes = hosts.groupBy("suffix").agg(*[F.sum(f"h{k}").alias(f"s{k}") for k in places])
    whole = suffixes.agg(*[F.sum(f"s{k}").alias(f"c{k}") for k in places]).first()
    texts = sum(x or 0.0 for x in whole)
    overall = [((whole[k] or 0.0) + 1) / (texts + len(places)) for k in places]

    def smoothed(own: str, parent: list[Column]) -> list[Column]:
        total = sum((F.col(f"{own}{k}") for k in places), F.lit(_PRIOR_TEXTS))
        return [(F.col(f"{own}{k}") + _PRIOR_TEXTS * parent[k]) / total for k in places]

    by_suffix = suffixes.select("suffix", *[p.alias(f"p{k}") for k, p in enumerate(smoothed("s", [F.lit(x) for x in overall]))])
    prior = F.array(*[F.log(p) for p in smoothed("h", [F.col(f"p{k}") for k in places])])
    priors = hosts.join(by_suffix, "suffix").select("host", prior.alias("prior"))

    final = _normalised(F.zip_with("logs", "prior", lambda a, b: a + b))
    best = F.array_max(F.zip_with(F.slice("final", 1, len(languages)), known, lambda p, x: F.struct(p.alias("p"), x.alias("x"))))
    sure = (F.col("n") > 0) & (F.col("best.p") >= min_probability) & (F.col("best.p") > F.col("final")[len(languages)])
    return (
        scored.join(priors, "host", "left")
        .withColumn("final", final)
        .withColumn("best", best)
        .select(
            F.col("id").alias(id_col),
            F.when(sure, F.col("best.x")).alias("language"),
            F.coalesce("best.p", F.lit(0.0)).alias("probability"),
            F.coalesce(sure, F.lit(False)).alias("accepted"),
        )
    )


def visible_text(html: str) -> Column:
    """Text of html column ``html``: markup, scripts, styles, comments and character references become blanks."""
    hidden = r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->|<[^>]*>|&#?\w+;"
    return F.regexp_replace(html, hidden, " ")


def declared_language(html: str) -> Column:
    """Value of the ``lang`` attribute of the html element; empty without one."""
    return F.regexp_extract(html, r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z]+)""", 1)


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every web page, from its text, the language that its markup declares and its address.

    The text model is fitted on the labelled ``documents``.
    """
    pages = read_input(spark, root, "pages").select("page_id", "url", visible_text("html").alias("text"), declared_language("html").alias("declared"))
    return identified(pages, train_text_model(documents(spark, root)), "page_id", declared_col="declared", address_col="url")
