"""Find licence notices in text with ordered signature rules.

Texts are reduced to lower-case words joined by single spaces, so rules are
written over words.  A rule runs only where its keyword occurs.  Detections
that lie inside another one are suppressed; of two that cover the same words,
the rule with the lower priority number stays.  Everything is built from SQL
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that always count, wherever their words stand next to each other.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Licence, keyword that must occur (a space in it is the end of a word), and the wording of its name in words.
#: ``V`` stands for an optional "version" or "v" before a number.
NAMES = [
    ("apache-1.1", "apache", "apache (software )?license V1 1"),
    ("apache-2.0", "apache", "apache (software )?(license )?V2( 0)?"),
    ("mit", " mit ", "mit( expat)?"),
    ("mit-0", " mit ", "mit (no attribution|0)"),
    ("x11", "x11", "x11"),
    ("isc", " isc ", "isc"),
    ("isc", "internet systems consortium", "internet systems consortium"),
    ("bsd-0-clause", "bsd", "(0 clause bsd|zero clause bsd|0bsd|bsd zero clause)"),
    ("bsd-1-clause", "bsd", "(1 clause bsd|bsd 1 clause)"),
    ("bsd-2-clause", "bsd", "(2 clause bsd|bsd 2 clause|simplified bsd|freebsd)"),
    ("bsd-3-clause", "bsd", "(3 clause bsd|bsd 3 clause|new bsd|revised bsd|modified bsd)"),
    ("bsd-4-clause", "bsd", "(4 clause bsd|bsd 4 clause|original bsd)"),
    ("bsd", "bsd", "bsd( style)?"),
    ("gpl-1.0", "general public", "(gnu )?general public license V1( 0)?"),
    ("gpl-2.0", "general public", "(gnu )?general public license V2( 0)?"),
    ("gpl-3.0", "general public", "(gnu )?general public license V3( 0)?"),
    ("gpl-2.0", "gpl", "(gnu )?gpl ?V2( 0)?( only| or later)?"),
    ("gpl-3.0", "gpl", "(gnu )?gpl ?V3( 0)?( only| or later)?"),
    ("lgpl-2.0", "general public", "(gnu )?(library|lesser) general public license V2( 0)?"),
    ("lgpl-2.1", "lesser general", "(gnu )?lesser general public license V2 1"),
    ("lgpl-3.0", "lesser general", "(gnu )?lesser general public license V3( 0)?"),
    ("lgpl-2.1", "lgpl", "(gnu )?lgpl ?V2 1( only| or later)?"),
    ("lgpl-3.0", "lgpl", "(gnu )?lgpl ?V3( 0)?( only| or later)?"),
    ("agpl-3.0", "affero", "(gnu )?affero general public license( V3( 0)?)?"),
    ("agpl-3.0", "agpl", "(gnu )?agpl ?V3( 0)?( only| or later)?"),
    ("gfdl", "free documentation", "(gnu )?free documentation license( V1 [1-3])?"),
    ("mpl-1.1", "mozilla", "mozilla public license V1 1"),
    ("mpl-2.0", "mozilla", "mozilla public license V2( 0)?"),
    ("mpl-2.0", "mpl", "mpl ?V2( 0)?"),
    ("epl-1.0", "eclipse", "eclipse public license V1( 0)?"),
    ("epl-2.0", "eclipse", "eclipse public license V2( 0)?"),
    ("edl-1.0", "eclipse", "eclipse distribution license( V1( 0)?)?"),
    ("eupl-1.2", "european union", "european union public licen[cs]e( V1 2)?"),
    ("cddl-1.0", "common development", "common development and distribution license( V1 [01])?"),
    ("cpl-1.0", "common public", "common public license( V1( 0)?)?"),
    ("cpal-1.0", "common public attribution", "common public attribution license( V1( 0)?)?"),
    ("artistic-1.0", "artistic", "artistic license V1( 0)?"),
    ("artistic-2.0", "artistic", "artistic license V2( 0)?"),
    ("bsl-1.0", "boost", "boost software license( V1( 0)?)?"),
    ("busl-1.1", "business source", "business source license( V1 1)?"),
    ("sspl-1.0", "server side public", "server side public license( V1)?"),
    ("elastic-2.0", "elastic", "elastic license V2( 0)?"),
    ("zlib", "zlib", "zlib( libpng)?"),
    ("libpng", "libpng", "libpng( license)?( V2)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "what the fuck", "do what the fuck you want to public license"),
    ("ofl-1.1", "open font", "(sil )?open font license( V1 1)?"),
    ("psf-2.0", "python software", "python software foundation license( V2( 0)?)?"),
    ("php-3.01", "php", "php license( V3 0?1)?"),
    ("ruby", "ruby", "ruby license"),
    ("perl", "perl", "same terms as perl( itself)?"),
    ("openssl", "openssl", "openssl license"),
    ("postgresql", "postgresql", "postgresql license"),
    ("ncsa", "ncsa", "(university of illinois )?ncsa( open source)?"),
    ("ms-pl", "microsoft public", "microsoft public license"),
    ("ms-rl", "microsoft reciprocal", "microsoft reciprocal license"),
    ("odbl-1.0", "open database", "open database license( V1( 0)?)?"),
    ("odc-by-1.0", "open data commons", "open data commons attribution license( V1( 0)?)?"),
    ("pddl-1.0", "public domain dedication", "public domain dedication and license( V1( 0)?)?"),
    ("cc0-1.0", "cc0", "cc0( 1 0)?( universal)?"),
    ("cc-by-sa", "creative commons", "creative commons attribution share ?alike( [1-4] [05])?( international| unported)?"),
    ("cc-by-nc", "creative commons", "creative commons attribution non ?commercial( [1-4] [05])?( international| unported)?"),
    ("cc-by-nd", "creative commons", "creative commons attribution no ?deriv(s|atives)( [1-4] [05])?( international| unported)?"),
    ("cc-by-nc-sa", "creative commons", "creative commons attribution non ?commercial share ?alike( [1-4] [05])?( international| unported)?"),
    ("cc-by-nc-nd", "creative commons", "creative commons attribution non ?commercial no ?deriv(s|atives)( [1-4] [05])?( international| unported)?"),
    ("cc-by", "creative commons", "creative commons attribution( [1-4] [05])?( international| unported)?"),
    ("cc-by-sa", "cc by", "cc by sa( [1-4] [05])?"),
    ("cc-by-nc", "cc by", "cc by nc( [1-4] [05])?"),
    ("cc-by-nd", "cc by", "cc by nd( [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by", "cc by nc sa( [1-4] [05])?"),
    ("cc-by-nc-nd", "cc by", "cc by nc nd( [1-4] [05])?"),
]

#: Notices that name no licence, or are known by their own wording.
NOTICES = [
    ("public-domain", "public domain", "(released|placed|dedicated|is) (in|into|to) the public domain", 40),
    ("mit", "permission is hereby", "permission is hereby granted free of charge to any person obtaining a copy", 5),
    ("isc", "permission to use", "permission to use copy modify and or distribute this software for any purpose", 5),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification", 5),
    ("zlib", "provided as is", "this software is provided as is without any express or implied warranty", 5),
    ("boost", "boost org", "boost org license 1 0", 15),
    ("apache-2.0", "apache org", "apache org licenses license 2 0", 15),
    ("gpl", "gnu org", "gnu org licenses gpl", 15),
    ("cc-by", "creativecommons org", "creativecommons org licenses by [1-4] [05]", 15),
    ("cc-by-sa", "creativecommons org", "creativecommons org licenses by sa [1-4] [05]", 15),
    ("cc-by-nc", "creativecommons org", "creativecommons org licenses by nc [1-4] [05]", 15),
    ("cc0-1.0", "creativecommons org", "creativecommons org publicdomain zero 1 0", 15),
    ("proprietary", "proprietary", "(confidential and proprietary|proprietary and confidential)", 60),
    ("copyright", "copyright", "copyright( c)? (19|20)[0-9][0-9]", 90),
]

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def signature_rules() -> list[tuple[str, str, str, int]]:
    """All rules as (label, keyword, pattern over words, priority).

    Each named licence is looked for in four notices: an SPDX tag, a sentence
    that grants it, its full title, and a pointer to its terms.
    """
    forms = [
        (10, "spdx license identifier {0}"),
        (20, "(licensed|released|distributed|available|published|provided) under (the )?(terms of )?(the )?{0}( licen[cs]e)?( V[0-9]( [0-9])?)?"),
        (30, "(the )?{0} licen[cs]e( V[0-9]( [0-9])?)?"),
        (35, "(subject to|see|under|governed by) (the )?(terms of )?(the )?{0}"),
    ]
    rules = [(label, key, form.format(f"({name})"), priority) for priority, form in forms for label, key, name in NAMES]
    # A full title is a notice by itself.
    rules += [(label, key, f"(the )?{name}", 40) for label, key, name in NAMES if "public licen" in name or "license" in name.split("(")[0]]
    rules += [(label, phrase, phrase, 50) for phrase, label in BASE_PHRASES.items()] + NOTICES
    return [(label, key, pattern.replace("V", "(version |v ?)?"), priority) for label, key, pattern, priority in rules]


def gates() -> list[str]:
    """The keywords of all rules, without those that hold another one: a text with none of them matches no rule."""
    keys = sorted({key for _, key, _, _ in signature_rules()})
    return [key for key in keys if not any(other in key for other in keys if other != key)]


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _base_places(words: Column, phrase: str, n_words: Column) -> Column:
    """How often a phrase stands in `` word word ... ``, and its first and last place."""
    between = F.split(words, f" {phrase}(?= )", -1)
    count = F.size(between) - 1
    last = n_words - (_spaces(F.element_at(between, -1)) - 1) - len(phrase.split())
    return F.struct(
        count.cast("long").alias("count"),
        F.when(count > 0, _spaces(F.element_at(between, 1))).cast("long").alias("first"),
        F.when(count > 0, last).cast("long").alias("last"),
    )


def _detections(words: Column) -> Column:
    """Every place a rule matches: begin, end (negative, so longer sorts first), priority, label."""
    rules = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(b).alias("key"), F.lit(f" ({c})(?= )").alias("pattern"), F.lit(d).alias("priority")) for a, b, c, d in signature_rules()])

    def places(rule: Column) -> Column:
        # The matched words keep their places; marks are set before the first and after the last one.
        marked = F.split(F.regexp_replace(words, rule["pattern"], F.lit(" \x01$1\x02")), " ")
        at = lambda test: F.filter(F.transform(marked, lambda word, i: F.when(test(word), i - 1)), lambda i: i.isNotNull())
        begins, ends = at(lambda word: word.startswith("\x01")), at(lambda word: word.endswith("\x02"))
        return F.zip_with(begins, ends, lambda b, e: F.struct(b.alias("begin"), (-e).alias("end"), rule["priority"].alias("priority"), rule["label"].alias("label")))

    return F.array_sort(F.flatten(F.transform(F.filter(rules, lambda rule: F.contains(words, rule["key"])), places)))


def _outermost(found: Column) -> Column:
    """Detections that no earlier or longer one covers; they come sorted."""
    kind = "array<struct<begin:int,end:int,priority:int,label:string>>"
    start = F.struct(F.lit(-1).alias("reach"), F.array().cast(kind).alias("kept"))
    step = lambda done, x: F.when(-x["end"] <= done["reach"], done).otherwise(
        F.struct((-x["end"]).alias("reach"), F.concat(done["kept"], F.array(x)).alias("kept"))
    )
    return F.aggregate(found, start, step)["kept"]


def scan_licenses(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices in every text.

    Returns doc_id, n_words, n_base (places of the base phrases), first_word
    and last_word (the smallest and largest of those, counted from 0),
    base_labels and labels (arrays, distinct and sorted), and detections
    (begin, end, priority and label of each notice that no other one covers).
    Null and empty texts have no words and no labels; every row is reported on
    its own, so repeated ids stay.
    """
    clean = F.regexp_replace(F.translate(F.coalesce(F.col(text_col), F.lit("")), _UPPER, _LOWER), _SEPARATORS, " ")
    words = df.select(F.col(id_col).alias("doc_id"), F.concat(F.lit(" "), F.trim(clean), F.lit(" ")).alias("words"))
    gate = F.lit(False)
    for key in gates():
        gate = gate | F.contains("words", F.lit(key))
    sized = words.select(
        "doc_id",
        F.when(F.col("words") == "  ", 0).otherwise(_spaces(F.col("words")) - 1).cast("long").alias("n_words"),
        F.when(gate, F.col("words")).alias("words"),
    )
    base = [_base_places(F.col("words"), phrase, F.col("n_words")).alias(label) for phrase, label in BASE_PHRASES.items()]
    hit = F.col("words").isNotNull()
    scanned = sized.select("doc_id", "n_words", F.when(hit, F.struct(*base)).alias("base"), F.when(hit, _detections(F.col("words"))).alias("found"))
    kept = scanned.select("doc_id", "n_words", "base", F.when(F.size("found") > 0, _outermost(F.col("found"))).alias("kept"))
    each = [F.col("base").getField(label) for label in BASE_PHRASES.values()]
    zero = F.lit(0).cast("long")
    labels = F.filter(F.array(*[F.when(b["count"] > 0, F.lit(label)) for b, label in zip(each, BASE_PHRASES.values(), strict=True)]), lambda x: x.isNotNull())
    none = F.array().cast("array<string>")
    return kept.select(
        "doc_id",
        "n_words",
        F.coalesce(each[0]["count"] + each[1]["count"] + each[2]["count"], zero).alias("n_base"),
        F.array_min(F.array(*[b["first"] for b in each])).alias("first_word"),
        F.array_max(F.array(*[b["last"] for b in each])).alias("last_word"),
        F.sort_array(labels).alias("base_labels"),
        F.sort_array(F.array_union(labels, F.coalesce(F.array_distinct(F.col("kept.label")), none))).alias("labels"),
        F.transform(F.col("kept"), lambda x: F.struct(x["begin"], (-x["end"]).alias("end"), x["priority"], x["label"])).alias("detections"),
    )
