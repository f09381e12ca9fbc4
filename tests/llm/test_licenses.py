import textwrap

from pricelake.llm import licenses
from pricelake.llm.license_texts import BOUNDS, FILES, MIT, SHORT_TEXTS


def test_spelling_does_not_matter(spark):
    # Made-up documents around known licences.
    texts = [
        "The MIT License is short.", "prose\nReleased under the MIT License.\nprose", f"Copyright (c) 2020 Some One\n\n{MIT}",
        "# " + MIT.replace("\n", "\n# ").replace("sublicense", "sub-license").upper(), "This work is licensed under the Apache Licence, version 2.0",
        None, "", "SPDX-License-Identifier: GPL-3.0-or-later\nCC BY-NC 4.0",
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["text_license"], r["line_licenses"]) for r in licenses.find_licenses(frame).collect()}
    assert got == {0: (None, []), 1: (None, ["MIT"]), 2: ("MIT", []), 3: ("MIT", []), 4: ("Apache-2.0", ["Apache-2.0"]),
                   5: (None, []), 6: (None, []), 7: (None, ["CC-BY-NC-4.0", "GPL-3.0"])}
    assert licenses.find_licenses(frame.limit(0)).isEmpty()


def test_whole_licenses_are_found(spark):
    texts = [(spdx, (FILES / f"{spdx}.txt").read_text()) for spdx in BOUNDS]
    texts += [(spdx, textwrap.fill(text, 60)) for spdx, text in texts if "Copyright" not in text[:600]]
    apache, gpl = (dict(texts[:len(BOUNDS)])[spdx] for spdx in ("Apache-2.0", "GPL-3.0"))
    texts += [("Apache-2.0", apache[apache.index("1. Definitions"):apache.index("APPENDIX")]), ("GPL-3.0", gpl[gpl.index("Preamble"):])]
    # A copyright line made up for the test.
    texts += [(spdx, f"{spdx.replace('-Clause', ' Clause')} License\n\nCopyright (c) 2020, Some One\n\n{text}") for spdx, text in SHORT_TEXTS.items()]
    texts += [(None, apache.replace("perpetual", "temporary"))]
    frame = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["text_license"] for r in licenses.find_licenses(frame).collect()}
    assert [got[k] for k in range(len(texts))] == [spdx for spdx, _ in texts]
