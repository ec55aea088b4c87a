"""The language of web pages, from several kinds of evidence.

Bayes' rule adds up, per language, the log likelihood of the page's text under
byte-trigram counts, what the markup declares, what the address says, and how common
the language is on the page's host. Host priors are smoothed towards their site and
sites towards all pages, from counts that ordinary grouped aggregation gives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm.words import text_buffers, text_groups
from tallybook.session import shared_dir

BUCKETS = 1 << 16  # byte trigrams are counted in this many buckets per language
MAX_LANGUAGES = 512  # tasks hold 256 KB of weights for each
EVIDENCE_CAP = 12.0  # trigrams of one text overlap, so their evidence saturates
DECLARED_ODDS = 9.0  # a declared language is this much likelier than each other one
ADDRESS_ODDS = 4.0
PRIOR_PAGES = 20.0  # weight of the wider prior, in pages

# The language that most pages under a country's suffix are in, where it has one. Country
# codes are not language codes: .uk is not Ukrainian.
COUNTRY_LANGUAGES = {
    "ar": "es", "at": "de", "au": "en", "bg": "bg", "br": "pt", "cl": "es", "cn": "zh", "co": "es",
    "cz": "cs", "de": "de", "dk": "da", "ee": "et", "es": "es", "fi": "fi", "fr": "fr", "gr": "el",
    "hr": "hr", "hu": "hu", "id": "id", "ie": "en", "il": "he", "ir": "fa", "is": "is", "it": "it",
    "jp": "ja", "kr": "ko", "lt": "lt", "lv": "lv", "mx": "es", "nl": "nl", "no": "no", "nz": "en",
    "pe": "es", "pl": "pl", "pt": "pt", "ro": "ro", "rs": "sr", "ru": "ru", "se": "sv", "si": "sl",
    "sk": "sk", "th": "th", "tr": "tr", "tw": "zh", "ua": "uk", "uk": "en", "us": "en", "vn": "vi",
}
# A site is the registered name: example.org, but also example.co.uk.
_SITE = r"([^.]+\.(?:ac|co|com|edu|gov|ne|net|or|org)\.[a-z]{2}|[^.]+\.[^.]+)$"

# Text of a page: scripts, styles and comments go, then all tags and entities.
_HIDDEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->"
_TAGS = r"(?s)<[^>]*>|&[#\w]+;"


def visible_text(html: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(html, _HIDDEN, " "), _TAGS, " ")


def _trigrams(data: np.ndarray) -> np.ndarray:
    """The bucket of each byte trigram; A-Z count as a-z."""
    low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    if len(low) < 3:
        return np.zeros(0, np.int64)
    joined = low[:-2] << np.uint32(16) | low[1:-1] << np.uint32(8) | low[2:]
    return (joined * np.uint32(2654435761) >> np.uint32(16)).astype(np.int64)


def trigram_counts(docs: DataFrame, languages: list[str]) -> np.ndarray:
    """Counts over all documents (text, lang), a row per language. Each task sends one
    table of fixed size, and the tables are summed by Spark."""
    place = {name: i for i, name in enumerate(languages)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(place), BUCKETS), np.int64)
        for batch in batches:
            data, bounds = text_buffers(batch.column("text"))
            langs = batch.column("lang").to_pylist()
            for i, lang in enumerate(langs):
                if lang in place:
                    counts[place[lang]] += np.bincount(_trigrams(data[bounds[i]:bounds[i + 1]]),
                                                       minlength=BUCKETS)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts.ravel()[found])],
                                         names=["cell", "n"])

    sums = (docs.select("text", "lang").mapInArrow(run, "cell bigint, n bigint")
            .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    table = np.zeros(len(place) * BUCKETS)
    table[sums["cell"].to_numpy(np.int64)] = sums["n"]
    return table.reshape(len(place), BUCKETS)


def _scores(languages: list[str], logs: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_buffers(batch.column("text"))
            out = np.zeros((batch.num_rows, len(languages)))
            for first, last in text_groups(bounds):
                low = bounds[first]
                part = _trigrams(data[low:bounds[last]])
                for i in range(first, last):
                    own = part[bounds[i] - low:max(bounds[i] - low, bounds[i + 1] - low - 2)]
                    if len(own):
                        total = logs[:, own].sum(axis=1)
                        out[i] = (total - total.max()) / max(1.0, len(own) / 200)
            flat = pa.ListArray.from_arrays(
                pa.array(np.arange(len(out) + 1) * len(languages), pa.int32()), out.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("row"), flat], names=["row", "text_log"])
    return run


def identify(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """(page_id, language, probability, declared, by_text) of every page.

    `pages` has (page_id, url, html) and `docs` texts of known language (text, lang).
    A page without text, declaration and host gets the language that is most common
    among all pages; ties go to the first language in order. Missing evidence of a
    kind counts as none. Repeated rows get a row each. Without any text of known language,
    every page's language is null.
    """
    shared_dir(pages.sparkSession)
    known = docs.filter("lang IS NOT NULL").groupBy("lang").count().orderBy(
        F.desc("count"), "lang").limit(MAX_LANGUAGES + 1).collect()
    languages = sorted(r.lang for r in known)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"texts of more than {MAX_LANGUAGES} languages")
    if not languages:
        return pages.selectExpr("page_id", "string(null) AS language", "double(null) AS probability",
                                "string(null) AS declared", "string(null) AS by_text")
    counts = trigram_counts(docs, languages) + 0.5
    logs = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)

    countries = F.create_map(*[F.lit(x) for pair in COUNTRY_LANGUAGES.items() for x in pair])
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#:]+)", 1))
    own = pages.select(
        "page_id", F.nullif(host, F.lit("")).alias("host"),
        F.lower(F.regexp_extract("html", r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})(?![a-z])", 1))
        .alias("declared"),
        F.try_element_at(countries, F.lower(F.regexp_extract(
            "url", r"//[^/?#]*\.([a-zA-Z]{2})(?:[:/?#]|$)", 1))).alias("suffix"),
        F.lower(F.regexp_extract("url", r"//[^/]+/([a-zA-Z]{2})(?:[/?#]|$)", 1)).alias("folder"),
        F.coalesce(visible_text(F.col("html")), F.lit("")).alias("text"))
    facts = ["page_id", "host", "declared", "suffix", "folder"]
    row = F.struct(*facts).alias("row")
    kind = own.select(row).schema["row"].dataType.simpleString()
    names = F.array(*map(F.lit, languages))
    scored = (own.select(row, "text").mapInArrow(
        _scores(languages, logs), f"row {kind}, text_log array<double>")
        .select("row.*", F.transform("text_log", lambda x: F.greatest(x, F.lit(-EVIDENCE_CAP)))
                .alias("text_log"))).checkpoint()

    def said(column: str, odds: float) -> Column:
        known_value = F.array_contains(names, F.col(column))
        return F.transform(names, lambda n: F.when(
            known_value & (n == F.col(column)), F.lit(float(np.log(odds)))).otherwise(0.0))

    def add(a: Column, b: Column) -> Column:
        return F.zip_with(a, b, lambda x, y: x + y)

    page = scored.withColumn("evidence", add(
        add(F.col("text_log"), said("declared", DECLARED_ODDS)),
        add(said("suffix", ADDRESS_ODDS), said("folder", ADDRESS_ODDS))))
    best = F.get(names, (F.array_position("evidence", F.array_max("evidence")) - 1).cast("int"))
    site = F.regexp_extract("host", _SITE, 1)
    page = page.withColumn("first", best).withColumn("site", site)

    # Counts of first guesses per host, smoothed towards the site and then all pages.
    each = [F.count_if(F.col("first") == n).cast("double") for n in languages]
    hosts = page.groupBy("site", "host").agg(F.array(*each).alias("h")).checkpoint()
    summed = [F.sum(F.get("h", F.lit(i))) for i in range(len(languages))]
    whole = hosts.agg(F.array(*summed)).first()[0]
    share = [(n or 0.0) + 1.0 for n in whole]
    general = F.array(*[F.lit(n / sum(share)) for n in share])

    def smoothed(counts: Column, wider: Column) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(counts, wider, lambda c, w: (c + PRIOR_PAGES * w) / (total + PRIOR_PAGES))

    sites = hosts.groupBy("site").agg(F.array(*summed).alias("s")).select(
        F.col("site").alias("_site"), smoothed(F.col("s"), general).alias("s"))
    priors = hosts.join(sites, F.col("site").eqNullSafe(F.col("_site"))).select(
        F.col("host").alias("_host"), smoothed(F.col("h"), F.col("s")).alias("prior"))
    fused = page.join(priors, F.col("host").eqNullSafe(F.col("_host"))).withColumn(
        "total", F.zip_with("evidence", "prior", lambda e, p: e + F.log(p)))
    top = F.array_max("total")
    return fused.withColumn("_top", top).select(
        "page_id", F.get(names, (F.array_position("total", F.col("_top")) - 1).cast("int"))
        .alias("language"),
        (1 / F.aggregate("total", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("_top"))))
        .alias("probability"), F.nullif("declared", F.lit("")).alias("declared"),
        F.get(names, (F.array_position("text_log", F.array_max("text_log")) - 1).cast("int"))
        .alias("by_text"))
