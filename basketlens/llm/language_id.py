"""The language of each text, from all evidence there is about it.

Three sources of evidence are combined by Bayes' rule: how likely the text is in
each language (runs of three letters), what language the markup declares, and
what languages the host usually publishes.  Host priors are smoothed towards
those of the address suffix, and these towards the whole corpus, so a host with
few texts follows its suffix.  All counts come from grouped aggregations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.words import map_texts, slices, text_bytes
from basketlens.sources.workspace import materialize

#: Stands for text that is in none of the known languages.
UNKNOWN = "und"
_SLOTS = 1 << 15
_BYTES = np.arange(256)
#: Letters in lower case; everything else counts as a blank.
_FOLDED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint32)
_FOLDED[~(((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) | (_BYTES >= 128))] = 32


def _grams(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all three-byte runs, and whether each lies in one text and has a letter."""
    folded = _FOLDED[data]
    a, b, c = folded[:-2], folded[1:-1], folded[2:]
    slots = ((a * np.uint32(0x9E3779B1) + b) * np.uint32(0x85EBCA77) + c) * np.uint32(0xC2B2AE3D) >> np.uint32(17)
    good = (b != 32) | ((a != 32) & (c != 32))
    for back in (1, 2):
        cut = at[1:-1] - back
        good[cut[(cut >= 0) & (cut < len(good))]] = False
    return slots, good


class TextModel(NamedTuple):
    """Log-probabilities of three-letter runs, a row for each language."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Letter runs of each text, and its log-likelihood in each language over that at random."""
        data, at = text_bytes(texts)
        known, scores = np.zeros(len(texts), np.int64), np.zeros((len(texts), len(self.languages)))
        if len(data) < 3:
            return known, scores
        slots, good = _grams(data, at)
        slots, place = slots[good], np.concatenate([[0], np.cumsum(good)])
        first = place[np.minimum(at, len(good))]
        known = np.diff(first)
        full = np.flatnonzero(known)
        if len(full):
            for k, weights in enumerate(self.weights):
                scores[full, k] = np.add.reduceat(weights[slots], first[full])
        return known, scores


def train_text_model(
    labelled: DataFrame, texts_per_language: int = 1000, text: str = "text", language: str = "lang"
) -> TextModel:
    """A model of every language in ``labelled``.

    Counts letter runs in ``texts_per_language`` different texts of each language,
    the same ones in every run; copies of a text count again.  Rows without text or language are left out."""
    coded = labelled.select(
        F.col(language).alias("language"), F.col(text).alias("text"), F.xxhash64(text).alias("code")
    ).where("language is not null and length(text) > 2")
    # The texts with the smallest hashes are found by their hashes alone, so no text is shuffled.
    order = Window.partitionBy("language").orderBy("code")
    last = (
        coded.groupBy("language", "code")
        .agg(F.lit(1))
        .withColumn("_turn", F.row_number().over(order))
        .where(F.col("_turn") <= texts_per_language)
        .groupBy("language")
        .agg(F.max("code").alias("last"))
    )
    # The model has a row for each language in the driver, so there are few of them.
    sample = coded.join(F.broadcast(last), "language").where("code <= last").select("language", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                data, at = text_bytes(part.column("text"))
                slots, good = _grams(data, at)
                row = np.searchsorted(at, np.arange(len(slots)), side="right") - 1
                names = np.array(part.column("language").to_pylist(), object)
                for name in set(names.tolist()):
                    own = good & (names == name)[row]
                    total[name] = total.get(name, 0) + np.bincount(slots[own], minlength=_SLOTS)
        for name, counts in total.items():
            slots = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(slots)), pa.array(slots), pa.array(counts[slots])], ["language", "slot", "n"]
            )

    counted = sample.mapInArrow(count, "language string, slot bigint, n bigint")
    rows = counted.groupBy("language", "slot").agg(F.sum("n").alias("n")).collect()
    languages = sorted({r.language for r in rows})
    table = np.full((len(languages), _SLOTS), 0.05)
    for r in rows:
        table[languages.index(r.language), r.slot] += r.n
    weights = np.log(table / table.sum(1, keepdims=True)) - math.log(1 / _SLOTS)
    return TextModel(languages, weights.astype(np.float32))


def identify_languages(
    texts: DataFrame,
    model: TextModel,
    keep: Sequence[str],
    declared: str | None = None,
    host: str | None = None,
    suffix: str | None = None,
    text: str = "text",
    trust: float = 0.2,
    smoothing: float = 20.0,
) -> DataFrame:
    """``keep`` columns of every row, its ``language`` and the ``confidence`` in it (0 to 1).

    ``declared``, ``host`` and ``suffix`` name columns with the language given in
    the markup, the host and the ending of its address; each may be missing or
    null, and then says nothing.  Letter runs overlap and repeat each other, so
    the text's log-likelihood counts by ``trust``.  ``smoothing`` is the number of
    texts by which a suffix or host follows the level above it.

    A text without letters, or that is no likelier in any language than at
    random, is ``und`` with confidence 0, whatever is declared.
    """
    kept = [c for c in keep if c.lower() not in {"language", "confidence"}]
    if not model.languages:
        return texts.select(*kept, F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("confidence"))
    names = {"_declared": declared, "_host": host, "_suffix": suffix}
    columns = {k: F.col(v).cast("string") if v else F.lit(None).cast("string") for k, v in names.items()}

    def measure(column: pa.Array):
        known, scores = model.scores(column)
        best = np.where((scores.max(1) > 0) & (known > 0), scores.argmax(1), -1)
        return pa.array(scores.tolist(), pa.list_(pa.float64())), best

    scored = materialize(
        map_texts(texts.withColumns(columns), measure, "_scores array<double>, _vote bigint", [*kept, *columns], text),
        "text-scores",
    )
    count = len(model.languages)
    votes = [F.sum(F.when(F.col("_vote") == k, F.col("n")).otherwise(0)).cast("double") for k in range(count)]
    cells = materialize(
        scored.where("_vote >= 0").groupBy(*columns, "_vote").agg(F.count("*").alias("n")), "language-votes"
    )
    level = lambda *by: cells.groupBy(*by).agg(F.array(*votes).alias("_votes"))
    total = lambda v: F.aggregate(v, F.lit(0.0), lambda a, x: a + x)
    follow = lambda above: F.zip_with(
        "_votes", above, lambda n, p: (n + smoothing * p) / (total(F.col("_votes")) + smoothing)
    )
    even = F.array(*[F.lit(1 / count)] * count)
    whole = level().select(follow(even)).first()[0]
    whole = even if whole[0] is None else F.array(*map(F.lit, whole))
    by_suffix = level("_suffix").where("_suffix is not null").select("_suffix", follow(whole).alias("_by_suffix"))
    by_host = (
        level("_host", "_suffix")
        .where("_host is not null")
        .join(by_suffix, "_suffix", "left")
        .select("_host", F.col("_suffix").alias("_host_suffix"), follow(F.coalesce("_by_suffix", whole)).alias("_by_host"))
    )
    # How often each language declares this: the shares of a declared value among the texts of a language.
    of_language = {r._vote: r.n for r in cells.groupBy("_vote").agg(F.sum("n").alias("n")).collect()}
    sizes = F.array(*[F.lit(float(of_language.get(k, 0))) for k in range(count)])
    by_declared = level("_declared").where("_declared is not null").select(
        "_declared", F.zip_with("_votes", sizes, lambda n, all_: (n + 0.5) / (all_ + 1)).alias("_by_declared")
    )
    joined = (
        scored.join(by_declared, "_declared", "left")
        .join(by_suffix, "_suffix", "left")
        .join(
            by_host.withColumnRenamed("_host", "_name"),
            (F.col("_host") == F.col("_name")) & F.col("_suffix").eqNullSafe(F.col("_host_suffix")),
            "left",
        )
    )
    logs = lambda p: F.transform(p, lambda x: F.ln(x))
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    nothing = F.array(*[F.lit(0.0)] * count)
    evidence = add(
        F.transform("_scores", lambda s: s * trust),
        add(logs(F.coalesce("_by_host", "_by_suffix", whole)), F.coalesce(logs(F.col("_by_declared")), nothing)),
    )
    top = F.array_max("_evidence")
    spread = F.aggregate("_evidence", F.lit(0.0), lambda a, x: a + F.exp(x - F.array_max("_evidence")))
    found = F.col("_vote") >= 0
    label = F.element_at(F.array(*map(F.lit, model.languages)), F.array_position("_evidence", top).cast("int"))
    return joined.withColumn("_evidence", evidence).select(
        *kept,
        F.when(found, label).otherwise(UNKNOWN).alias("language"),
        F.when(found, 1 / spread).otherwise(0.0).alias("confidence"),
    )


def web_evidence(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with ``text`` (the page without markup), ``declared``, ``host`` and ``suffix``."""
    host = F.lower(F.try_parse_url(url, F.lit("HOST")))
    hidden = r"(?is)<(script|style)\b[^>]*>.*?</\1>|<[^>]*>|&[a-z#0-9]+;"
    declared = F.regexp_extract(html, r"(?i)<html\b[^>]*\blang=[\"']?([a-z]+)", 1)
    return pages.withColumns(
        {
            "text": F.regexp_replace(html, hidden, " "),
            "declared": F.nullif(F.lower(declared), F.lit("")),
            "host": host,
            "suffix": F.nullif(F.substring_index(host, ".", -1), F.lit("")),
        }
    )
