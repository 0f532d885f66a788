"""Licence scan: recognise licences by the sentences that state them.

A text is cut into sentences, which are normalised to lower-case words. Known licence
sentences map to identifiers (``SENTENCES``); the sequence of identifiers is then matched
against licence rules (``RULES``) in their order, so a full text is named by all its
clauses and a short notice by its one sentence. A rule takes the identifiers that it
matches, and later rules see only what is left. A licence's own text is known by its title
(``TITLES``), which also takes the other licences that the text only mentions.

All steps are built-in functions on the row, so the scan reads each text once where it lies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.rows import read_documents

#: How the licences' own texts begin, and the sentences about licences that follow in them.
TITLES = {
    "AGPL-3.0": ("gnu affero general public license version 3 19 november 2007", "agpl3 gpl3 lgpl"),
    "Apache-2.0": ("apache license version 2 0 january 2004", "apache2"),
    "Artistic": ("the artistic license", "noendorse"),
    "CC0-1.0": ("cc0 1 0 universal|creative commons legal code cc0 1 0 universal", "cc0"),
    "GFDL-1.2": ("gnu free documentation license version 1 2 november 2002", "gpl2 gpl3"),
    "GFDL-1.3": ("gnu free documentation license version 1 3 3 november 2008", "gpl2 gpl3 ccbysa"),
    "GPL-1.0": ("gnu general public license version 1 february 1989", "gpl2 gpl3"),
    "GPL-2.0": ("gnu general public license version 2 june 1991", "gpl2 lgpl"),
    "GPL-3.0": ("gnu general public license version 3 29 june 2007", "gpl3 agpl3 lgpl"),
    "LGPL-2.0": ("gnu library general public license version 2 june 1991", "gpl2 lgpl"),
    "LGPL-2.1": ("gnu lesser general public license version 2 1 february 1999", "gpl2 lgpl"),
    "LGPL-3.0": ("gnu lesser general public license version 3 29 june 2007", "gpl3 lgpl"),
    "MPL-1.1": ("mozilla public license version 1 1", "mpl2"),
    "MPL-2.0": ("mozilla public license version 2 0", "mpl2 gpl2 gpl3 lgpl agpl3 asis"),
}
#: Known sentences: an identifier, and what the normalised sentence contains.
SENTENCES = {
    "apache2": r"licensed under the apache license version 2",
    "gpl3": r"licensed under the gnu general public license version 3|gnu general public license.*version 3",
    "gpl2": r"gnu general public license.*version 2",
    "lgpl": r"gnu lesser general public license",
    "agpl3": r"gnu affero general public license",
    "mpl2": r"mozilla public license.*2 0",
    "mit": r"(licensed|released|distributed|available) under the (terms of the )?mit license",
    "bsd": r"(licensed|released|distributed|available) under (the|a) (terms of the )?(\w+ clause )?bsd( style)? license",
    "ccbyncsa": r"licensed under (a |the )?(cc by nc sa|creative commons attribution noncommercial sharealike)",
    "ccbync": r"licensed under (a |the )?(cc by nc|creative commons attribution noncommercial)",
    "ccbysa": r"licensed under (a |the )?(cc by sa|creative commons attribution sharealike)",
    "ccbynd": r"licensed under (a |the )?(cc by nd|creative commons attribution noderivatives)",
    "ccby": r"licensed under (a |the )?(cc by|creative commons attribution)",
    "cc0": r"\bcc0\b|creative commons zero",
    "unlicense": r"free and unencumbered software released into the public domain",
    "grantcharge": r"permission is hereby granted free of charge to any person obtaining a copy",
    "grantfee": r"permission to use copy modify and or distribute this software for any purpose",
    "keepnotice": r"above copyright notice and this permission notice shall be included",
    "redistribute": r"redistribution and use in source and binary forms",
    "noendorse": r"(neither the name|the names?) of .* (endorse|promote)",
    "asis": r"(software|work) is provided .*as is",
}
#: Licences in the order in which they are tried, and the identifiers that state them, in order.
RULES = {
    "MIT": ("grantcharge", "keepnotice", "asis"),
    "BSD-3-Clause": ("redistribute", "noendorse", "asis"),
    "BSD-2-Clause": ("redistribute", "asis"),
    "ISC": ("grantfee", "asis"),
    "Apache-2.0": ("apache2",),
    "AGPL-3.0": ("agpl3",),
    "LGPL": ("lgpl",),
    "GPL-3.0": ("gpl3",),
    "GPL-2.0": ("gpl2",),
    "MPL-2.0": ("mpl2",),
    "MIT (notice)": ("mit",),
    "BSD (notice)": ("bsd",),
    "CC-BY-NC-SA": ("ccbyncsa",),
    "CC-BY-NC": ("ccbync",),
    "CC-BY-SA": ("ccbysa",),
    "CC-BY-ND": ("ccbynd",),
    "CC-BY": ("ccby",),
    "CC0-1.0": ("cc0",),
    "Unlicense": ("unlicense",),
}
#: Every known sentence has one of these words, so texts and sentences without them are passed over.
HINT = r"(?i)licen[cs]e|permission|redistribution|unencumbered|provided|cc0|commons|endorse|promote"
#: Where a sentence ends: not after the "v." of a version, nor at a semicolon before the version of the licence just named.
SENTENCE_END = (
    r"\n\s*\n|(?<=[.:!?])(?<!\bv\.)\s+"
    r"|(?<=;)\s++(?!\W*(either\W+version|version\W+\d[\d.]*\W+of\W+the\W+licen[cs]e)\b)"
)


def sentence_ids(text: Column) -> Column:
    """The identifiers of the known sentences, in the order of the text."""
    lines = F.split(F.regexp_replace(F.lower(text), r"[^\S\n]+", " "), SENTENCE_END)
    words = F.transform(lines, lambda s: F.trim(F.regexp_replace(s, r"[^\p{L}\p{N}]+", " ")))

    def named(sentence: Column) -> Column:
        titles = {f"text:{name}": f"^({title})" for name, (title, _) in TITLES.items()}
        (first, pattern), *rest = (titles | SENTENCES).items()
        return reduce(lambda case, x: case.when(sentence.rlike(x[1]), x[0]), rest, F.when(sentence.rlike(pattern), first))

    hinted = F.filter(words, lambda s: s.rlike(HINT))
    return F.filter(F.transform(hinted, named), lambda x: x.isNotNull())


def with_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``sentences``, the known sentences' identifiers, and ``licenses``, those that rules recognise.

    Both are empty for NULL and empty texts. Columns of these names are replaced.
    """
    none = F.array().cast("array<string>")
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.withColumn("sentences", F.when(text.rlike(HINT), sentence_ids(text)).otherwise(none))
    state = F.struct(F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" ")).alias("left"), none.alias("names"))
    texts = [(name, f" text:{name} ( ({held.replace(' ', '|')}) )*") for name, (_, held) in TITLES.items()]
    clauses = [(name, "".join(f" {x} .*?" for x in ids)[:-3]) for name, ids in RULES.items()]
    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(ids).alias("ids")) for name, ids in texts + clauses))

    def apply(done: Column, rule: Column) -> Column:
        left, names = done.getField("left"), done.getField("names")
        matches = F.regexp_like(left, rule.getField("ids"))
        return F.struct(
            F.when(matches, F.regexp_replace(left, rule.getField("ids"), F.lit(""))).otherwise(left).alias("left"),
            F.when(matches, F.array_union(names, F.array(rule.getField("name")))).otherwise(names).alias("names"),
        )

    named = F.aggregate(rules, state, apply, lambda done: done.getField("names"))
    return found.withColumn("licenses", F.when(F.size("sentences") > 0, named).otherwise(none))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with a known licence sentence: ``doc_id``, its ``licenses`` and ``sentences``."""
    found = with_licenses(read_documents(spark, data_dir).select("doc_id", "text"))
    return found.filter(F.size("sentences") > 0).select("doc_id", "licenses", "sentences")
