"""Find licence notices in texts with ordered signature rules.

A rule is a regular expression over the text's lower-case words, joined by one
space.  It only runs where its keyword occurs.  Where matches overlap, a match
that lies inside one found earlier (in order of start, length and rule) is
dropped, so "gnu lesser general public license version 3" is one notice and
not three.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import sets_aside, text_of
from tributary.llm.license_wordings import SENTENCES, TITLES

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
NOTICE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: No such word's character stands before; "_" ends a word.
WORD_START = r"(?<![^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])"

#: Phrases that count wherever their words stand side by side, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

@dataclass(frozen=True)
class Rule:
    """Every match of ``regex`` contains ``keyword``, whose words are whole or the starts of words.

    ``strength`` tells how sure a match is, from 0 to 1."""

    label: str
    keyword: str
    regex: str
    strength: float


def versioned() -> list[Rule]:
    """Rules for the licence families whose names combine a variant, a version and an addition."""
    rules = []
    families = (
        ("lgpl", "(lesser|library) general public", ("2", "2 1", "3")),
        ("agpl", "affero general public", ("1", "3")),
        ("gpl", "general public", ("1", "2", "3")),
    )
    for label, name, versions in families:
        for version in versions:
            number = rf"(v ?| version )?{version}( 0)?"
            short = version.replace(" ", ".")
            notice = rf"(gnu )?{name} license as published by the free software foundation (either )?version {version}( 0)?( of the license)?"
            later = r" or( at your option)? any later version"
            rules.append(Rule(f"{label}-{short}-or-later", "license as", notice + later, 1.0))
            rules.append(Rule(f"{label}-{short}-only", "license as", f"{notice} only", 1.0))
            rules.append(Rule(f"{label}-{short}", "license as", notice, 1.0))
            rules.append(Rule(f"{label}-{short}", "gnu", rf"version {version}( 0)? of the gnu {name} license", 1.0))
            for ending, addition in (("-or-later", r" or( at your option)?( any)? later( version)?"), ("-only", " only")):
                rules.append(Rule(f"{label}-{short}{ending}", "license", rf"(gnu )?{name} license ?{number}{addition}", 1.0))
                rules.append(Rule(f"{label}-{short}{ending}", label, rf"{label} ?{number}{addition}", 0.9))
            rules.append(Rule(f"{label}-{short}", "license", rf"(gnu )?{name} license ?{number}", 1.0))
            rules.append(Rule(f"{label}-{short}", label, rf"{label} ?{number}", 0.8))
        rules.append(Rule(label, "license", rf"gnu {name} license", 0.9))
    for parts in ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd"):
        words = {"by": "attribution", "sa": "share ?alike", "nd": "no ?deriv(ative)?s?", "nc": "non ?commercial"}
        long_name = " ".join(words[p] for p in parts.split())
        label = "cc-" + parts.replace(" ", "-")
        for version in ("1 0", "2 0", "2 5", "3 0", "4 0"):
            short = version.replace(" ", ".")
            rules.append(Rule(f"{label}-{short}", "cc", rf"cc {parts} {version}", 1.0))
            rules.append(Rule(f"{label}-{short}", "creative", rf"creative commons {long_name} {version}", 1.0))
            rules.append(Rule(f"{label}-{short}", "creativecommons", rf"creativecommons org licenses {parts} {version}", 1.0))
        rules.append(Rule(label, "cc", rf"cc {parts}", 0.8))
        rules.append(Rule(label, "creative", rf"creative commons {long_name}", 0.9))
    named = (
        ("apache", "apache", ("1 0", "1 1", "2 0")),
        ("mpl", "mozilla public", ("1 0", "1 1", "2 0")),
        ("epl", "eclipse public", ("1 0", "2 0")),
        ("osl", "open software", ("1 0", "1 1", "2 0", "2 1", "3 0")),
    )
    for label, name, versions in named:
        for version in versions:
            rules.append(Rule(f"{label}-{version.replace(' ', '.')}", name, rf"{name} license (v ?|version )?{version}", 1.0))
        rules.append(Rule(label, name, rf"{name} license", 0.9))
    return rules


def rules() -> list[Rule]:
    """All rules in order of priority: exact versions before families, families before bare names."""
    every = [*versioned(), *[Rule(*signature, 1.0) for signature in SENTENCES], *[Rule(*signature, 0.9) for signature in TITLES]]
    return sorted(every, key=lambda rule: -rule.strength)


def _signatures() -> Column:
    fields = lambda i, r: F.struct(
        F.lit(i).alias("priority"), F.lit(r.label).alias("label"), F.lit(r.keyword).alias("keyword"),
        F.lit(rf"(?<![^ ])(?:{r.regex})(?![^ ])").alias("regex"), F.lit(r.strength).alias("strength"),
    )
    return F.array(*[fields(i, r) for i, r in enumerate(rules())])


def _places(words: Column, rule: Column) -> Column:
    """Where a rule's expression matches: (start, -end, priority, label, strength), offsets in ``words``.

    The text between matches and the matches themselves alternate, so their
    lengths add up to the offsets.
    """
    pairs = F.zip_with(
        F.regexp_extract_all(words, rule["regex"], F.lit(0)),
        F.split(words, rule["regex"], -1),
        lambda match, gap: F.struct(F.length(match).alias("match"), F.length(gap).alias("gap")),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("found"))
    return F.aggregate(
        F.filter(pairs, lambda p: p["match"].isNotNull()),
        start,
        lambda seen, p: F.struct(
            (seen["at"] + p["gap"] + p["match"]).alias("at"),
            F.concat(
                seen["found"],
                F.array(F.struct((seen["at"] + p["gap"]).alias("start"), (-(seen["at"] + p["gap"] + p["match"])).alias("end"))),
            ).alias("found"),
        ),
        lambda seen: F.transform(
            seen["found"], lambda f: F.struct(f["start"], f["end"], rule["priority"], rule["label"], rule["strength"])
        ),
    )


@sets_aside
def scanned(docs: DataFrame) -> DataFrame:
    """Add the licence notices found in each text.

    n_words counts the text's words.  n_base, first_word, last_word and
    base_labels tell where the three base phrases stand and what they name.
    ``notices`` holds the label of every notice that is left after suppression,
    ``labels`` these and the base labels, and ``score`` the strength of the
    surest notice, 0 without any.  A null text has no words.  Texts without any
    keyword are passed over after one look.
    """
    lower = F.translate(text_of(), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    keywords = "|".join(sorted({max(rule.keyword.split(), key=len) for rule in rules()} | {phrase.split()[-1] for phrase in PHRASES}))
    hinted = text_of().rlike(rf"(?i){WORD_START}(?:{keywords})")
    words = docs.withColumn("n_words", F.regexp_count(text_of(), F.lit(NOTICE_WORD.replace(r"\x60", r"\x40\x5B-\x60"))).cast("long"))
    words = words.withColumn("_words", F.when(hinted, F.regexp_extract_all(lower, F.lit(NOTICE_WORD), F.lit(0))))
    at = lambda i, phrase: F.slice("_words", i + 1, len(phrase.split())) == F.array(*[F.lit(w) for w in phrase.split()])
    label = lambda i: F.coalesce(*[F.when(at(i, phrase), F.lit(name)) for phrase, name in PHRASES.items()])
    last_words = F.array(*[F.lit(phrase.split()[0]) for phrase in PHRASES])
    starts = F.filter(F.transform("_words", lambda w, i: F.when(F.array_contains(last_words, w), i)), lambda i: i.isNotNull())
    found = words.withColumn("_base", F.filter(F.transform(starts, lambda i: F.struct(i.alias("at"), label(i).alias("label"))), lambda b: b["label"].isNotNull()))
    found = found.withColumn("_joined", F.array_join("_words", " ")).drop("_words")
    candidates = F.filter(_signatures(), lambda rule: F.contains("_joined", rule["keyword"]))
    found = found.withColumn(
        "_matches",
        F.when(F.col("_joined").isNotNull(), F.sort_array(F.flatten(F.transform(candidates, lambda rule: _places(F.col("_joined"), rule))))),
    ).drop("_joined")
    outer = F.aggregate(
        "_matches",
        F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score")),
        lambda seen, m: F.when(-m["end"] <= seen["end"], seen).otherwise(
            F.struct(
                (-m["end"]).alias("end"),
                F.array_union(seen["labels"], F.array(m["label"])).alias("labels"),
                F.greatest(seen["score"], m["strength"]).alias("score"),
            )
        ),
    )
    found = found.withColumn("_kept", outer)
    base = F.coalesce(F.transform("_base", lambda b: b["label"]), F.array().cast("array<string>"))
    notices = F.coalesce(F.col("_kept.labels"), F.array().cast("array<string>"))
    return found.withColumns({
        "n_base": F.greatest(F.size(base), F.lit(0)).cast("long"),
        "first_word": F.get("_base", F.lit(0))["at"].cast("long"),
        "last_word": F.get("_base", F.size("_base") - 1)["at"].cast("long"),
        "base_labels": F.array_join(F.array_sort(F.array_distinct(base)), ","),
        "notices": notices,
        "labels": F.array_join(F.array_sort(F.array_distinct(F.concat(base, notices))), ","),
        "score": F.coalesce(F.col("_kept.score"), F.lit(0.0)),
    }).drop("_base", "_matches", "_kept")
