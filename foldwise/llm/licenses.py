"""Finding licences named in texts, with ordered signature rules.

Each rule is a regular expression over a text's words: a licence's full or short
name, its SPDX identifier after the SPDX tag, or a sentence that only its own text
has.  A rule runs only on texts with a word that starts with its keyword, which every
match holds, and no rule runs on a text without any of the words in ``REQUIRED``.  Where detections overlap, one that lies inside another gives way
to it; of two that cover the same words, the rule of higher priority stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.text import let, lower_ascii

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that count wherever they stand, with the label each stands for.
BASE_PHRASES = [
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
]

# What may follow the name of a Creative Commons licence.
_CC_END = r"(?: \d \d)?(?: (?:international|unported|generic))?(?: public)?(?: licen[cs]e)?"
# Conditions of Creative Commons licences: label, short form, long form.
_CC_CONDITIONS = [
    ("cc-by-nc-sa", " nc sa", " non ?commercial share ?alike"),
    ("cc-by-nc-nd", " nc nd", " non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
    ("cc-by-nc", " nc", " non ?commercial"),
    ("cc-by-nd", " nd", " no ?deriv(?:ative)?s?(?: works)?"),
    ("cc-by-sa", " sa", " share ?alike"),
    ("cc-by-3.0", " 3 0", " 3 0"),
    ("cc-by-4.0", " 4 0", " 4 0"),
    ("cc-by", "", ""),
]

# Licence names as they appear in running words: label, keyword, pattern.
LICENSE_NAMES = [
    ("afl-3.0", "academic", r"academic free licen[cs]e(?: v(?:ersion )?3(?: 0)?)?"),
    ("agpl-3.0", "affero", r"gnu affero general public licen[cs]e(?: v(?:ersion )?3)?"),
    ("apache-1.1", "apache", r"apache (?:software )?licen[cs]e v?(?:ersion )?1 1"),
    ("apache-2.0", "apache", r"apache (?:software )?licen[cs]e v?(?:ersion )?2(?: 0)?"),
    ("artistic-1.0", "artistic", r"artistic licen[cs]e(?: v?(?:ersion )?1 0)?"),
    ("artistic-2.0", "artistic", r"artistic licen[cs]e v?(?:ersion )?2 0"),
    ("beerware", "beer", r"beer ware licen[cs]e"),
    ("bsd-2-clause", "bsd", r"(?:2 clause|simplified|freebsd) bsd licen[cs]e"),
    ("bsd-3-clause", "bsd", r"(?:3 clause|new|revised|modified) bsd licen[cs]e"),
    ("bsd-4-clause", "bsd", r"(?:4 clause|original|old) bsd licen[cs]e"),
    ("bsd", "bsd", r"bsd(?: style)? licen[cs]e"),
    ("bsl-1.0", "boost", r"boost software licen[cs]e(?: v?(?:ersion )?1 0)?"),
    ("busl-1.1", "business", r"business source licen[cs]e(?: v?(?:ersion )?1 1)?"),
    ("cc0-1.0", "cc0", r"(?:cc0(?: 1 0)?|creative commons cc0(?: 1 0)?)(?: universal)?(?: public domain dedication| licen[cs]e)?"),
    ("cddl-1.0", "distribution", r"common development and distribution licen[cs]e(?: v?(?:ersion )?1 [01])?"),
    ("cecill-2.1", "cecill", r"cecill(?: free software)? licen[cs]e(?: agreement)?"),
    ("cpl-1.0", "common", r"common public licen[cs]e(?: v?(?:ersion )?1 0)?"),
    ("ecl-2.0", "educational", r"educational community licen[cs]e(?: v?(?:ersion )?2 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public licen[cs]e v?(?:ersion )?1 0"),
    ("epl-2.0", "eclipse", r"eclipse public licen[cs]e(?: v?(?:ersion )?2 0)?"),
    ("eupl-1.2", "european", r"european union public licen[cs]e(?: v?(?:ersion )?1 [12])?"),
    ("gfdl-1.3", "documentation", r"gnu free documentation licen[cs]e(?: v?(?:ersion )?1 [123])?"),
    ("gpl-2.0", "gnu", r"gnu general public licen[cs]e v(?:ersion )?2"),
    ("gpl-3.0", "gnu", r"gnu general public licen[cs]e v(?:ersion )?3"),
    ("gpl", "gnu", r"gnu (?:general public licen[cs]e|gpl licen[cs]e)"),
    ("isc", "isc", r"isc licen[cs]e"),
    ("lgpl-2.1", "lesser", r"gnu lesser general public licen[cs]e v(?:ersion )?2 1"),
    ("lgpl-3.0", "lesser", r"gnu lesser general public licen[cs]e(?: v(?:ersion )?3)?"),
    ("lgpl-2.0", "library", r"gnu library general public licen[cs]e(?: v(?:ersion )?2)?"),
    ("lppl-1.3c", "latex", r"latex project public licen[cs]e"),
    ("mit-0", "attribution", r"mit no attribution licen[cs]e"),
    ("mit", "mit", r"mit(?: x11)? licen[cs]e"),
    ("mit", "expat", r"expat licen[cs]e"),
    ("mit", "x11", r"x11 licen[cs]e"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[cs]e v?(?:ersion )?1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[cs]e(?: v?(?:ersion )?2 0)?"),
    ("ms-pl", "microsoft", r"microsoft public licen[cs]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[cs]e"),
    ("ncsa", "illinois", r"university of illinois(?: ncsa)? open source licen[cs]e"),
    ("odbl-1.0", "database", r"open (?:data commons open )?database licen[cs]e"),
    ("ofl-1.1", "sil", r"sil open font licen[cs]e(?: v?(?:ersion )?1 1)?"),
    ("osl-3.0", "open", r"open software licen[cs]e(?: v?(?:ersion )?3 0)?"),
    ("php-3.01", "php", r"php licen[cs]e(?: v?(?:ersion )?3 0?1)?"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e"),
    ("psf-2.0", "python", r"python software foundation licen[cs]e(?: v?(?:ersion )?2)?"),
    ("ruby", "ruby", r"ruby licen[cs]e"),
    ("sspl-1.0", "server", r"server side public licen[cs]e(?: v?(?:ersion )?1)?"),
    ("unicode", "unicode", r"unicode licen[cs]e agreement"),
    ("vim", "vim", r"vim licen[cs]e"),
    ("wtfpl", "want", r"do what the f\w+ you want to public licen[cs]e"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[cs]e"),
    ("zpl-2.1", "zope", r"zope public licen[cs]e(?: v?(?:ersion )?2 [01])?"),
    ("agpl-3.0", "agpl", r"agpl ?v?3(?: 0)?"),
    ("apache-2.0", "apache", r"apache 2 0(?: licen[cs]e)?"),
    ("bsd-2-clause", "bsd", r"bsd 2 clause(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", r"bsd 3 clause(?: licen[cs]e)?"),
    ("bsd-4-clause", "bsd", r"bsd 4 clause(?: licen[cs]e)?"),
    ("gpl-2.0", "gpl", r"gpl ?v?2(?: 0)?"),
    ("gpl-3.0", "gpl", r"gpl ?v?3(?: 0)?"),
    ("lgpl-2.1", "lgpl", r"lgpl ?v?2 1"),
    ("lgpl-3.0", "lgpl", r"lgpl ?v?3(?: 0)?"),
    ("mpl-2.0", "mpl", r"mpl ?v?2 0"),
    *((label, "creative", f"creative commons (?:attribution{long}|by{short}){_CC_END}") for label, short, long in _CC_CONDITIONS),
    *((label, "cc", f"cc by{short}{_CC_END}") for label, short, _ in _CC_CONDITIONS),
]

# Sentences that stand in a licence's own text, or in the notice it asks for: label, keyword, pattern.
_BSD_TEXT = "redistribution and use in source and binary forms with or without modification are permitted"
_GPL_NOTICE = "general public license as published by the free software foundation(?: either)? version"
LICENSE_SENTENCES = [
    ("agpl-3.0", "affero", f"gnu affero {_GPL_NOTICE} 3"),
    ("bsd-4-clause", "redistribution", _BSD_TEXT + r"(?: [^ ]+){1,150}? all advertising materials mentioning features or use"),
    ("bsd-3-clause", "redistribution", _BSD_TEXT + r"(?: [^ ]+){1,150}? neither the names? of"),
    ("bsd", "redistribution", _BSD_TEXT),
    ("bsl-1.0", "permission", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("cc0-1.0", "waived", "has waived all copyright and related or neighboring rights"),
    ("gpl-2.0", "gnu", f"gnu {_GPL_NOTICE} 2"),
    ("gpl-3.0", "gnu", f"gnu {_GPL_NOTICE} 3"),
    ("isc", "permission", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided"),
    ("lgpl-2.1", "lesser", f"gnu lesser {_GPL_NOTICE} 2 1"),
    ("lgpl-3.0", "lesser", f"gnu lesser {_GPL_NOTICE} 3"),
    ("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("zlib", "warranty", "without any express or implied warranty in no event will the authors be held liable for any damages"),
]

# How a text refers to a licence, strongest claim first: pattern around the name, weight.
CLAIMS = [
    (r"(?:licensed|released|distributed|published|available) under (?:the )?(?:terms of )?(?:the )?(?:%s)", 1.0),
    (r"(?:subject to|governed by|under) (?:the )?(?:terms (?:and conditions )?of )?(?:the )?(?:%s)", 0.9),
    (r"(?:copy|text|version) of (?:the )?(?:%s)", 0.7),
    (r"(?:%s)", 0.5),
]

# Every match of a rule holds at least one of these.
REQUIRED = ["licen", "cc", "creative", "apache", "bsd", "gpl", "mpl", "permission", "redistribution", "waived", "unencumbered", "warranty"]


def _spdx_rules() -> list[tuple[str, str, str]]:
    """Each label as an SPDX identifier, anywhere in the expression after the SPDX tag."""
    rules = []
    for label in dict.fromkeys(label for label, *_ in LICENSE_NAMES + LICENSE_SENTENCES):
        name = label.replace("-", " ").replace(".", " ")
        before = r"spdx license identifier (?:[a-z0-9 ]{1,60} (?:and|or|with) )?"
        rules.append((label, "spdx", f"{name}(?<= {before}{name})"))
    return rules


def signature_rules() -> list[tuple[str, str, str, float, bool]]:
    """All rules in order of priority: label, keyword, pattern, weight, base."""
    named = [(label, keyword, claim % name, weight, False)
             for claim, weight in CLAIMS for label, keyword, name in LICENSE_NAMES]
    named += [(label, keyword, pattern, 1.0, False) for label, keyword, pattern in LICENSE_SENTENCES + _spdx_rules()]
    return named + [(label, phrase.split()[0], phrase, 0.5, True) for phrase, label in BASE_PHRASES]


def _detections(words: Column, rule: Column) -> Column:
    """Where a rule matches ``words``, which start and end with a space and hold single ones."""
    pattern = F.concat(F.lit("(?<= )"), rule["pattern"], F.lit("(?= )"))
    marked = F.split(F.regexp_replace(words, pattern, F.lit("\x01$0")), " ")
    starts = F.filter(F.transform(marked, lambda w, n: F.when(w.startswith("\x01"), n - 1)), lambda n: n.isNotNull())
    return let(F.regexp_extract_all(words, pattern, F.lit(0)), lambda found: F.transform(starts, lambda start, n: F.struct(
        start.alias("start"), (-start - F.size(F.split(found[n], " "))).alias("minus_end"),
        rule["priority"].alias("priority"), rule["label"].alias("label"),
        rule["weight"].alias("weight"), rule["base"].alias("base"))))


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the licences that each text names.

    New columns: ``n_words``; ``detections``, every match with its first word,
    end, label and weight, sorted by place; ``labels``, those of the matches that
    no other match contains; and ``certainty``, the weight of the strongest of
    these, 0 without any.  Words are runs of letters, digits and characters
    beyond ASCII, with A-Z lower-cased.  Null and empty texts have no words and
    no detections.  Existing columns with these names are replaced.
    """
    rules = F.array(*[
        F.struct(F.lit(n).alias("priority"), F.lit(label).alias("label"), F.lit(f" {keyword}").alias("keyword"),
                 F.lit(pattern).alias("pattern"), F.lit(weight).alias("weight"), F.lit(base).alias("base"))
        for n, (label, keyword, pattern, weight, base) in enumerate(signature_rules())])
    whole = F.coalesce(F.col(text), F.lit(""))
    worth_reading = whole.rlike("(?i)" + "|".join(REQUIRED))
    words = F.concat(F.lit(" "), F.btrim(F.regexp_replace(lower_ascii(whole), NO_WORD, " ")), F.lit(" "))
    matches = let(words, lambda w: F.array_sort(F.flatten(F.transform(
        F.filter(rules, lambda r: w.contains(r["keyword"])), lambda r: _detections(w, r)))))
    found = docs.withColumns({
        "n_words": F.regexp_count(whole, F.lit(WORD)).cast("long"),
        "detections": F.when(worth_reading, matches),
    })
    # In this order a match lies inside an earlier one exactly when it ends no later than all before it.
    nothing = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("weight"))
    outer = F.aggregate("detections", nothing, lambda kept, d: F.when(-d["minus_end"] <= kept["end"], kept).otherwise(F.struct(
        (-d["minus_end"]).alias("end"), F.array_union(kept["labels"], F.array(d["label"])).alias("labels"),
        F.greatest(kept["weight"], d["weight"]).alias("weight"))))
    spans = F.transform("detections", lambda d: F.struct(
        d["start"].alias("start"), (-d["minus_end"]).alias("end"), d["label"].alias("label"),
        d["weight"].alias("weight"), d["base"].alias("base")))
    return found.withColumn("_outer", outer).withColumns({
        "detections": F.coalesce(spans, F.array().cast("array<struct<start:int,end:int,label:string,weight:double,base:boolean>>")),
        "labels": F.coalesce("_outer.labels", F.array().cast("array<string>")),
        "certainty": F.coalesce("_outer.weight", F.lit(0.0)),
    }).drop("_outer")
