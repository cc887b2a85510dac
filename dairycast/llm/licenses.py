"""Find licence notices by a positional index of their rarest words.

The index holds each notice's words by position.  A file is looked up by those
of its words that are rarest in the corpus among a notice's; each hit proposes
where the notice would start, the other words are compared at their relative
positions, and the notice's key phrase must stand there in full.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dairycast.llm.common import let

#: Words that each notice is looked up by; one of them may be missing from a longer notice.
PROBES = 3
#: Share of a longer notice's words that must stand at their positions.
LEAST_SHARE = 0.8


@dataclass(frozen=True)
class Notice:
    label: str
    text: str
    key: str
    base: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def exact(self) -> bool:
        return self.text == self.key


def phrase(label: str, text: str, base: bool = False) -> Notice:
    """A notice that must stand word by word."""
    return Notice(label, text, text, base)


#: Names of licences, then the wording of their usual notices, lower-cased and without punctuation.
NOTICES = (
    phrase("gpl", "gnu general public license", base=True),
    phrase("apache", "apache license", base=True),
    phrase("cc-by", "cc by", base=True),
    phrase("mit", "mit license", base=True),
    phrase("gpl-2", "gnu general public license version 2"),
    phrase("gpl-3", "gnu general public license version 3"),
    phrase("lgpl", "gnu lesser general public license"),
    phrase("agpl", "gnu affero general public license"),
    phrase("apache-2", "apache license version 2 0"),
    phrase("cc-by-nc", "cc by nc"),
    phrase("cc-by-nd", "cc by nd"),
    phrase("cc-by-sa", "cc by sa"),
    phrase("mpl", "mozilla public license"),
    phrase("epl", "eclipse public license"),
    Notice(
        "mit-notice",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        "free of charge to any person obtaining a copy",
    ),
    Notice(
        "bsd-notice",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        "in source and binary forms",
    ),
    Notice(
        "isc-notice",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        "for any purpose with or without fee",
    ),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "released into the public domain"),
)


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits; every character beyond ASCII counts as a letter."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def document_counts(docs: DataFrame, text: str, notices: tuple[Notice, ...] = NOTICES) -> dict[str, int]:
    """How many documents hold each word of the notices; the driver gets a row a word at most."""
    known = F.array(*map(F.lit, sorted({w for n in notices for w in n.words})))
    found = docs.select(F.explode(F.array_intersect(words(F.col(text)), known)).alias("word"))
    return {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}


def find_notices(found: Column, counts: dict[str, int], notices: tuple[Notice, ...] = NOTICES) -> Column:
    """Array of (notice, start, share) of the notices among the words ``found``."""
    postings: dict[str, list[Column]] = {}
    for i, notice in enumerate(notices):
        rarest = sorted(set(notice.words), key=lambda w: (counts.get(w, 0), w))[: 1 if notice.exact else PROBES]
        for at, word in enumerate(notice.words):
            if word in rarest:
                postings.setdefault(word, []).append(F.struct(F.lit(i).alias("notice"), F.lit(at).alias("at")))
    index = F.create_map(*[c for word, hits in postings.items() for c in (F.lit(word), F.array(*hits))])
    templates = F.array(*[F.array(*map(F.lit, n.words)) for n in notices])
    keys = F.array(*[F.array(*map(F.lit, n.key.split())) for n in notices])
    key_at = F.array(*[F.lit(len(n.text[: n.text.index(n.key)].split())) for n in notices])

    def placed(w: Column) -> Column:
        hits = F.filter(F.transform(w, lambda x, i: F.when(x.isin(*postings), F.struct(x.alias("word"), i.alias("at")))), lambda h: h.isNotNull())
        starts = F.flatten(F.transform(hits, lambda h: F.transform(
            F.element_at(index, h["word"]), lambda p: F.struct(p["notice"].alias("notice"), (h["at"] - p["at"]).alias("start"))
        )))
        return F.array_distinct(starts)

    def share(w: Column, s: Column) -> Column:
        template = F.get(templates, s["notice"])
        same = F.filter(template, lambda x, i: x.eqNullSafe(F.get(w, s["start"] + i)))
        return F.size(same) / F.size(template)

    def has_key(w: Column, s: Column) -> Column:
        key, at = F.get(keys, s["notice"]), s["start"] + F.get(key_at, s["notice"])
        return (at >= 0) & (F.slice(w, F.greatest(at, F.lit(0)) + 1, F.size(key)) == key)

    return let(found, lambda w: F.filter(
        F.transform(F.filter(placed(w), lambda s: has_key(w, s)), lambda s: F.struct(s["notice"].alias("notice"), s["start"].alias("start"), share(w, s).alias("share"))),
        lambda m: m["share"] >= LEAST_SHARE,
    ))


def scan_licenses(docs: DataFrame, row_id: str = "doc_id", text: str = "text", notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Look for licence notices in every text.

    Returns ``row_id``, ``n_words``, ``n_base`` (all places of the base
    phrases), ``first_word`` and ``last_word`` (their smallest and largest
    start, null if there is none), ``base_labels``, ``labels`` (distinct,
    sorted, joined by commas) and ``score``, the best share of a notice's
    words found in place.  A null text is empty and has no notice; an empty
    table gives an empty result.
    """
    counts = document_counts(docs, text, notices)
    base = [i for i, n in enumerate(notices) if n.base]
    labels = F.array(*[F.lit(n.label) for n in notices])
    named = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda m: F.get(labels, m["notice"])))), ",")
    scanned = docs.select(row_id, let(
        words(F.col(text)),
        lambda w: F.struct(F.size(w).cast("long").alias("n_words"), find_notices(w, counts, notices).alias("found")),
    ).alias("_scan"))
    ours = F.filter("_scan.found", lambda m: m["notice"].isin(base))
    starts = F.transform(ours, lambda m: m["start"].cast("long"))
    return scanned.select(
        row_id, "_scan.n_words", F.size(ours).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        named(ours).alias("base_labels"), named(F.col("_scan.found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("_scan.found", lambda m: m["share"])), F.lit(0.0)).alias("score"),
    )
