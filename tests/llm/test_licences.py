"""Test licence detection against a brute-force word search."""

from __future__ import annotations

import random
import re

from aneroid.llm import licences, queries
from aneroid.llm.licence_notices import BASE_NOTICES
from tests.llm.corpora import (
    write_data_dir,
    make_documents_df,
    to_sorted_tuples,
    edge_case_documents,
    prose,
)


def _brute_force(text: str | None) -> tuple[int, list[tuple]]:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for label, notice_text, _ in BASE_NOTICES
        for start in range(len(words))
        if words[start : start + len(notice_text.split())] == notice_text.split()
    ]
    return len(words), sorted(matches)


def test_verbatim_notices_match_brute_force(spark):
    rng = random.Random(1)
    parts = [
        "under the",
        "MIT",
        "License",
        "Apache license",
        "version",
        "2",
        "CC",
        "by-NC",
        "cc by",
        "é",
    ]
    rows = [
        (n, "".join(rng.choice(parts) + rng.choice(" _\n.") for _ in range(n)))
        for n in range(200)
    ]
    rows += [
        (300, "cc by nc"),
        (301, "mit license"),
        (302, "under the mİt license"),
        (None, "by nc cc"),
    ]
    rows += [
        (303, prose(1, 100_000) + " cc-by-nc" * 2000),
        (304, "under the mit licenseé"),
    ]
    rows += edge_case_documents()
    result = licences.find_notices(
        make_documents_df(spark, [*rows, rows[200]])
    ).collect()
    actual = [
        (r.doc_id, r.n_words, [(n.start, n.label) for n in r.notices if n.verbatim])
        for r in result
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, *_brute_force(text)) for doc_id, text in rows
    )


def test_fuzzy_matching_tolerates_edits_but_requires_key_phrases(spark, tmp_path):
    texts = [
        "Permission is hereby granted, free of charge, to any one obtaining a copy of this software",
        "Permission is hereby granted, for a fee, to any person obtaining a copy of this software",
        "under the terms of the GNU Lesser General Public Licence",
        "licensed under the GNU General Public License, version 3. All rights reserved.",
        "the general public has no license to hunt a gnu",
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(str(tmp_path / "docs"))
    notices_df = licences.find_notices(spark.read.parquet(str(tmp_path / "docs")))
    labels = {
        row.doc_id: [notice.label for notice in row.notices]
        for row in notices_df.collect()
    }
    assert labels == {
        0: ["mit"],
        1: [],
        2: ["lgpl"],
        3: ["gpl", "all-rights-reserved"],
        4: [],
    }
    assert not re.search(
        "Python|Arrow|Pandas|RDD",
        notices_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert licences.find_notices(make_documents_df(spark, [])).collect() == []


def test_query_locates_base_notices_and_parses_spdx_tags(spark, tmp_path):
    texts = [
        "CC BY-NC, or else under the MIT License. cc by nc",
        "// SPDX-License-Identifier: BSD-3-Clause\nand more\n# SPDX-License-Identifier: LGPL-2.1-or-later.",
        "SPDX-License-Identifier: (MPL-2.0 OR AGPL-3.0-only) AND GPL-2.0+ WITH Classpath-exception-2.0",
        "Shared as CC BY-ND 4.0, and under the Eclipse Public Licence",
        None,
    ]
    result = (
        queries.licence_labels(spark, write_data_dir(spark, tmp_path, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert tuple(result[0]) == (0, 12, 3, 0, 9, "cc-by-nc,mit", "cc-by-nc,mit", 1.0)
    assert [row.labels for row in result[1:4]] == [
        "bsd-3-clause,lgpl-2.1",
        "agpl-3,gpl-2,mpl-2",
        "cc-by-nd,epl",
    ]
    assert tuple(result[4]) == (4, 0, 0, None, None, "", "", 0.0)
