"""Licences as people and tools write them, in lines made up for the tests."""

from __future__ import annotations

from marketspark.llm import licenses

IDENTIFIERS = {
    "MIT": "mit", "MIT-0": "mit-0", "Apache-1.1": "apache-1", "Apache-2.0": "apache-2", "GPL-1.0-only": "gpl-1", "GPL-2.0-only": "gpl-2",
    "GPL-2.0-or-later": "gpl-2", "GPL-3.0-only": "gpl-3", "GPL-3.0-or-later": "gpl-3", "LGPL-2.0-only": "lgpl-2",
    "LGPL-2.1-or-later": "lgpl-2", "LGPL-3.0-only": "lgpl-3", "AGPL-3.0-only": "agpl-3", "GFDL-1.3-only": "gfdl", "BSD-2-Clause": "bsd-2",
    "BSD-3-Clause": "bsd-3", "BSD-4-Clause": "bsd-4", "0BSD": "bsd-0", "ISC": "isc", "MPL-1.1": "mpl-1", "MPL-2.0": "mpl-2", "EPL-1.0": "epl-1",
    "EPL-2.0": "epl-2", "CDDL-1.0": "cddl-1", "CPL-1.0": "cpl", "EUPL-1.2": "eupl", "Artistic-1.0": "artistic-1",
    "Artistic-2.0": "artistic-2", "Zlib": "zlib", "libpng-2.0": "libpng", "BSL-1.0": "boost", "Unlicense": "unlicense", "WTFPL": "wtfpl",
    "Python-2.0": "python", "PSF-2.0": "python", "PHP-3.01": "php", "Ruby": "ruby", "OpenSSL": "openssl", "curl": "curl",
    "PostgreSQL": "postgresql", "MS-PL": "ms-pl", "MS-RL": "ms-rl", "OFL-1.1": "ofl", "NCSA": "ncsa", "AFL-3.0": "afl", "OSL-3.0": "osl",
    "UPL-1.0": "upl", "BUSL-1.1": "bsl", "SSPL-1.0": "sspl", "Elastic-2.0": "elastic-2", "ODbL-1.0": "odbl", "ODC-By-1.0": "odc-by",
    "PDDL-1.0": "pddl", "CC0-1.0": "cc0", "CC-BY-4.0": "cc-by", "CC-BY-SA-4.0": "cc-by-sa", "ECL-2.0": "ecl-2", "X11": "x11"}
SPOKEN = {
    "Licensed under GPLv2.": "gpl-2", "It is licensed under the LGPL": "lgpl", "Licensed under the BSD license": "bsd",
    "released under GNU GPL v3": "gpl-3", "published by MIT": "", "a tool used by curl": "", "used by Ruby programmers": "",
    "provided by Boost fans": "", "distributed under the terms of the Mozilla Public License 2.0": "mpl-2"}


def test_identifiers_and_spoken_names(spark):
    lines = {f"// SPDX-License-Identifier: {name}\n": label for name, label in IDENTIFIERS.items()} | SPOKEN
    documents = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licenses.find_licenses(documents).collect()}
    wrong = {line: (got[i], label) for i, (line, label) in enumerate(lines.items()) if got[i] != label}
    assert not wrong
