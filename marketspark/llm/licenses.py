"""Licences that texts name or quote, by ordered signature rules.

Rules are regular expressions over a text's lower-case words, one space apart.  A rule runs only on
documents that hold one of its keywords.  Where one detection lies within another, the one of
the stronger kind of rule stays; among equals, the longer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketspark.llm.spans import keyed_texts, matches

#: Characters between words: ASCII that is no letter or digit.
BETWEEN = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

#: Licences by label: keywords of which every way to call the licence holds one, and how it is called.
NAMES = {
    "mit": ("mit", r"mit"),
    "mit-0": ("mit", r"mit (?:0|no attribution)"),
    "apache-1": ("apache", r"apache(?: software)?(?: license)?(?: version)? 1(?: [01])?"),
    "apache-2": ("apache", r"apache(?: software)?(?: license)?(?: version)? 2(?: 0)?"),
    "gpl-1": ("gpl gpl1 gplv1 general", r"(?:gnu )?(?:gpl|general public license)(?: version | v|v| )?1(?: 0)?"),
    "gpl-2": ("gpl gpl2 gplv2 general", r"(?:gnu )?(?:gpl|general public license)(?: version | v|v| )?2(?: 0)?"),
    "gpl-3": ("gpl gpl3 gplv3 general", r"(?:gnu )?(?:gpl|general public license)(?: version | v|v| )?3(?: 0)?"),
    "gpl": ("gpl gnu", r"(?:gpl|gnu (?:gpl|general public license))"),
    "lgpl-2": ("lgpl lgpl2 lgplv2 lesser", r"(?:gnu )?(?:lgpl|lesser general public license)(?: version | v|v| )?2(?: [01])?"),
    "lgpl-3": ("lgpl lgpl3 lgplv3 lesser", r"(?:gnu )?(?:lgpl|lesser general public license)(?: version | v|v| )?3(?: 0)?"),
    "agpl-3": ("agpl agpl3 agplv3 affero", r"(?:gnu )?(?:agpl|affero general public license)(?: version | v|v| )?3(?: 0)?"),
    "gfdl": ("documentation gfdl", r"(?:gfdl|(?:gnu )?free documentation license)(?: version)?(?: 1 [123])?"),
    "bsd-2": ("bsd freebsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
    "bsd-3": ("bsd", r"(?:bsd 3 clause|3 clause bsd|new bsd|revised bsd|modified bsd)"),
    "bsd-4": ("bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd)"),
    "bsd-0": ("bsd 0bsd", r"(?:bsd zero clause|zero clause bsd|0bsd)"),
    "isc": ("isc", r"isc"),
    "mpl-1": ("mozilla mpl", r"(?:mpl|mozilla public license)(?: version)? 1(?: [01])?"),
    "mpl-2": ("mozilla mpl", r"(?:mpl|mozilla public license)(?: version)? 2(?: 0)?"),
    "epl-1": ("eclipse epl", r"(?:epl|eclipse public license)(?: version| v)? 1(?: 0)?"),
    "epl-2": ("eclipse epl", r"(?:epl|eclipse public license)(?: version| v)? 2(?: 0)?"),
    "edl": ("eclipse", r"eclipse distribution license(?: version| v)?(?: 1(?: 0)?)?"),
    "cddl-1": ("cddl development", r"(?:cddl|common development and distribution license)(?: version)?(?: 1 [01])?"),
    "cpl": ("common cpl", r"(?:cpl|common public license)(?: version)?(?: 1(?: 0)?)?"),
    "eupl": ("european eupl", r"(?:eupl|european union public licen[cs]e)(?: version| v)?(?: 1 [0-2])?"),
    "artistic-1": ("artistic", r"artistic(?: license)?(?: version)? 1(?: 0)?"),
    "artistic-2": ("artistic", r"artistic(?: license)?(?: version)? 2(?: 0)?"),
    "zlib": ("zlib", r"zlib(?: libpng)?"),
    "libpng": ("libpng", r"libpng(?: version)?(?: 2)?"),
    "boost": ("boost bsl", r"(?:bsl 1 0|boost(?: software license)?(?: version)?(?: 1(?: 0)?)?)"),
    "unlicense": ("unlicense", r"unlicense"),
    "wtfpl": ("wtfpl", r"wtfpl(?: version)?(?: 2)?"),
    "python": ("python psf", r"(?:python software foundation|python|psf)(?: license)?(?: version)?(?: 2(?: 0)?)?"),
    "php": ("php", r"php(?: license)?(?: version)?(?: 3(?: 01?)?)?"),
    "ruby": ("ruby", r"ruby"),
    "perl": ("perl", r"same terms as perl(?: itself)?"),
    "openssl": ("openssl", r"openssl"),
    "curl": ("curl", r"curl"),
    "postgresql": ("postgresql", r"postgresql"),
    "sqlite": ("evil", r"may you do good and not evil"),
    "ms-pl": ("microsoft ms", r"(?:ms pl|microsoft public license)"),
    "ms-rl": ("microsoft ms", r"(?:ms rl|microsoft reciprocal license)"),
    "ofl": ("font ofl", r"(?:ofl|(?:sil )?open font license)(?: version)?(?: 1 [01])?"),
    "ncsa": ("ncsa", r"(?:university of illinois )?ncsa(?: open source)?"),
    "afl": ("academic afl", r"(?:afl|academic free license)(?: version| v)?(?: [123](?: [01])?)?"),
    "osl": ("osl open", r"(?:osl|open software license)(?: version| v)?(?: [123](?: [01])?)?"),
    "upl": ("universal upl", r"(?:upl|universal permissive license)(?: version| v)?(?: 1(?: 0)?)?"),
    "bsl": ("busl business", r"(?:busl|business source license)(?: version)?(?: 1 1)?"),
    "sspl": ("side sspl", r"(?:sspl|server side public license)(?: version| v)?(?: 1(?: 0)?)?"),
    "elastic-2": ("elastic", r"elastic(?: license)?(?: version)?(?: 2(?: 0)?)?"),
    "odbl": ("database odbl", r"(?:odbl|open (?:data commons )?(?:open )?database license)(?: version| v)?(?: 1(?: 0)?)?"),
    "odc-by": ("commons odc", r"(?:odc by|open data commons attribution)(?: license)?(?: version| v)?(?: 1(?: 0)?)?"),
    "pddl": ("dedication pddl", r"(?:pddl(?: 1 0)?|public domain dedication and license)"),
    "cc0": ("cc0", r"cc0(?: 1 0)?(?: universal)?"),
    "cc-by": ("cc", r"cc by(?: [1-4] [05])?"),
    "cc-by-sa": ("cc", r"cc by sa(?: [1-4] [05])?"),
    "cc-by-nd": ("cc", r"cc by nd(?: [1-4] [05])?"),
    "cc-by-nc": ("cc", r"cc by nc(?: [1-4] [05])?"),
    "cc-by-nc-sa": ("cc", r"cc by nc sa(?: [1-4] [05])?"),
    "cc-by-nc-nd": ("cc", r"cc by nc nd(?: [1-4] [05])?"),
    "cc-by ": ("creative", r"creative commons attribution(?: [1-4] [05])?"),
    "cc-by-sa ": ("creative", r"creative commons attribution share ?alike(?: [1-4] [05])?"),
    "cc-by-nd ": ("creative", r"creative commons attribution no ?deriv(?:ative)?s(?: [1-4] [05])?"),
    "cc-by-nc ": ("creative", r"creative commons attribution non ?commercial(?: [1-4] [05])?"),
    "cc-by-nc-sa ": ("creative", r"creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?"),
    "cc-by-nc-nd ": ("creative", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: [1-4] [05])?"),
    "lgpl": ("lgpl lesser", r"(?:gnu )?(?:lgpl|lesser general public license)"),
    "agpl": ("agpl affero", r"(?:gnu )?(?:agpl|affero general public license)"),
    "bsd": ("bsd", r"bsd"),
    "ecl-2": ("ecl educational", r"(?:ecl|educational community license)(?: version)? 2(?: 0)?"),
    "cecill": ("cecill", r"cecill(?: [12] [01])?"),
    "zpl": ("zpl zope", r"(?:zpl|zope public license)(?: version)?(?: [12] [01])?"),
    "x11": ("x11", r"x11"),
    "w3c": ("w3c", r"w3c"),
}
#: Sentences of the licences themselves: label, keywords and wording.
CLAUSES = [
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "hereby", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("apache-2", "compliance", r"you may not use this file except in compliance with the license"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3", "endorse", r"neither the name of (?:\S+ ){1,12}nor the names of its contributors may be used to endorse"),
    ("bsd-4", "advertising", r"all advertising materials mentioning features or use of this software must display"),
    ("gpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("mpl-2", "mozilla", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("zlib", "altered", r"altered source versions must be plainly marked as such"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("boost", "boost", r"distributed under the boost software license version 1 0"),
    ("public-domain", "domain", r"(?:is|are|released|placed|dedicated) (?:in|into|to) the public domain"),
    ("all-rights-reserved", "reserved", r"all rights reserved"),
]
#: Phrases that always count, wherever their words stand together.
PHRASES = [("mit", "mit", "under the mit license"), ("apache-2", "apache", "apache license version 2"),
           ("cc-by-nc", "cc", "cc by nc")]
#: Kinds of rules from strong to weak: strength, confidence, and how they wrap a licence's name.
KINDS = [
    (4, 1.0, r"spdx license identifier {}(?: only| or later)?"),
    (3, 0.9, r"(?:licensed|released|distributed|available|published|provided|covered|used) (?:\S+ ){{0,2}}?under "
             r"(?:the )?(?:terms of )?(?:the )?{}(?: (?:public |international )?licen[cs]e)?"),
    (2, 0.7, r"{}(?: licen[cs]ed?)"),
    (1, 0.4, r"licen[cs]e (?:is |type |name )?(?:the )?{}"),
]

def signature_rules() -> list[tuple[str, str, int, float, bool, str]]:
    """Every rule as keywords, label, strength, confidence, whether it is a fixed phrase, and pattern."""
    rules = [(word, label.strip(), strength, sure, False, form.format(name))
             for label, (word, name) in NAMES.items() for strength, sure, form in KINDS]
    rules += [(word, label, 4, 1.0, False, wording) for label, word, wording in CLAUSES]
    rules += [(word, label, 1, 0.8, True, phrase) for label, word, phrase in PHRASES]
    return [(*rule, f"(?<= ){pattern}(?= )") for *rule, pattern in rules]


#: A text without any of the keywords between separators names no licence.
ANCHORS = (rf"(?i)(?<![^{BETWEEN}])(?:{'|'.join(sorted({word for rule in signature_rules() for word in rule[0].split()}))})"
           rf"(?![^{BETWEEN}])")


def find_licenses(documents: DataFrame) -> DataFrame:
    """The licences of every document.

    Returns doc_id, n_words, n_base (places of the fixed phrases), first_word and last_word (their
    first and last start, words from 0), base_labels, labels (those of all rules that stay) and
    score (confidence of the surest detection, 0 without any).  Null and empty texts have no words and no
    labels; repeated rows are returned as often.
    """
    spark: SparkSession = documents.sparkSession
    docs = keyed_texts(documents)
    rules = spark.createDataFrame(
        signature_rules(), "keywords string, label string, strength int, confidence double, phrase boolean, pattern string")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.split(F.trim(F.regexp_replace(F.translate("text", capitals, capitals.lower()), f"[{BETWEEN}]+", " ")), " ")
    choices = sorted({rule[0] for rule in signature_rules()})
    keywords = F.array(*(F.lit(word) for word in sorted({word for choice in choices for word in choice.split()})))
    held = F.array_intersect("words", keywords)
    named = docs.where(F.col("text").rlike(ANCHORS)).select("doc_id", "text_key", words.alias("words")).select(
        "doc_id", "text_key", F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).alias("text"), held.alias("held"))
    named = named.select("doc_id", "text_key", "text", F.explode(F.filter(
        F.array(*(F.lit(choice) for choice in choices)),
        lambda choice: F.arrays_overlap(F.split(choice, " "), F.col("held")))).alias("keywords"))
    spaces = F.char_length
    found = matches(named.join(F.broadcast(rules), "keywords"),
                    ["label", "strength", "confidence", "phrase", "pattern"],
                    lambda piece: spaces(piece) - spaces(F.replace(piece, F.lit(" "), F.lit(""))))
    found = found.withColumn("start", F.col("start") - 1).drop("hit")
    order = Window.partitionBy("doc_id", "text_key").orderBy(
        "start", F.desc("end"), F.desc("strength"), "label", "pattern").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.array(*(F.max(F.when(F.col("strength") >= s, F.col("end"))).over(order) for s in range(1, 5)))
    judged = found.withColumn("reach", reach).withColumn(
        "stays", F.coalesce(F.element_at("reach", F.col("strength")) < F.col("end"), F.lit(True)))
    labels = lambda which: F.array_join(F.sort_array(F.collect_set(F.when(which, F.col("label")))), ",")
    summary = judged.groupBy("doc_id", "text_key").agg(
        F.count_if("phrase").alias("n_base"), F.min(F.when(F.col("phrase"), F.col("start"))).alias("first_word"),
        F.max(F.when(F.col("phrase"), F.col("start"))).alias("last_word"),
        labels(F.col("phrase")).alias("base_labels"), labels(F.col("phrase") | F.col("stays")).alias("labels"),
        F.max("confidence").alias("score"))
    counted = docs.select("doc_id", "text_key", F.regexp_count("text", F.lit(f"[^{BETWEEN}]+")).cast("long").alias("n_words"))
    return counted.join(summary, ["doc_id", "text_key"], "left").fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}).select(
        "doc_id", "n_words", "n_base", F.col("first_word").cast("long").alias("first_word"),
        F.col("last_word").cast("long").alias("last_word"), "base_labels", "labels", "score")
