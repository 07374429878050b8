"""Tests for license and secret scanning. All credentials, names and paths in the data are fake."""

import hashlib
import random
import string
import textwrap
from pathlib import Path

import pytest

from pricelake.llm import queries
from pricelake.llm.license_texts import APACHE_HEADER, BSD_2_CLAUSE, BSD_3_CLAUSE, MIT
from pricelake.llm.licenses import (
    load_known_digests,
    compute_license_digests,
    read_license_folder,
    scan_licenses,
)
from pricelake.llm.secret_scan import (
    FEATURES,
    find_candidates,
    fit_secret_filter,
    redact_secrets,
    scan_secrets,
    with_features,
)
from tests.compare import assert_rows_equal, get_physical_plan, rows

FINDING_SCHEMA = (
    "value string, path string, before string, after string, is_secret boolean"
)
# Location of the standard license texts on Debian-based systems.
SYSTEM_LICENSES = Path("/usr/share/common-licenses")
LICENSE_NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License.": "MIT",
}


def test_detects_license_notices_in_sample_data(spark, data_dir, duck):
    expected = [
        (
            doc_id,
            [
                spdx_id
                for notice, spdx_id in LICENSE_NOTICES.items()
                if notice.lower() in text.split("\n")
            ],
        )
        for doc_id, text in duck.sql(
            "SELECT doc_id, lower(text) FROM documents"
        ).fetchall()
    ]
    actual = queries.license_scan(spark, data_dir)
    assert "Python" not in get_physical_plan(actual) and any(
        spdx_ids for _, spdx_ids in expected
    )
    assert_rows_equal(actual.select("doc_id", "licenses"), expected)


def test_license_matching_ignores_only_cosmetic_differences(documents):
    copyright_notice = "Copyright © 2001-2004, Ann Other\r\nAll rights reserved.\r\n"
    cases = [
        (f"MIT Licence\n\nCopyright (c) 2020 A. Person\n{MIT}", "MIT"),
        (textwrap.indent(textwrap.fill(MIT.upper(), 30), " * "), "MIT"),
        (
            MIT.replace("sublicense", "sub-licence")
            .replace('"', "“")
            .replace(" and ", " & "),
            "MIT",
        ),
        (
            copyright_notice
            + BSD_3_CLAUSE.replace("HOLDER", "OWNER").replace("1.", "(a)"),
            "BSD-3-Clause",
        ),
        (
            BSD_2_CLAUSE.replace("1.", "*").replace("2.", "*").replace("\n", "\r"),
            "BSD-2-Clause",
        ),
        (APACHE_HEADER.replace("http:", "https:"), "Apache-2.0"),
        (APACHE_HEADER.replace("2.0", "1.1"), None),
        (MIT.replace("without restriction", "with restriction"), None),
        (f"{MIT}\nThe Software shall not be sold.", None),
    ]
    actual = scan_licenses(documents(enumerate(text for text, _ in cases)))
    assert rows(actual, "doc_id", "license") == [
        (n, spdx_id) for n, (_, spdx_id) in enumerate(cases)
    ]


def test_license_matching_accepts_any_holder_but_rejects_modified_terms(documents):
    custom_holder_text = BSD_3_CLAUSE.replace(
        "the copyright holder", "Oasis\nWidgets, Inc."
    )
    custom_holder_text = custom_holder_text.replace(
        "THE COPYRIGHT HOLDERS", "OASIS"
    ).replace("THE COPYRIGHT HOLDER", "OASIS")
    single_name_text = BSD_3_CLAUSE.replace("Neither the name", "The name")
    cases = [
        (
            f"Copyright 2020 Oasis Widgets. All\nrights reserved.\n{custom_holder_text}",
            "BSD-3-Clause",
        ),
        (single_name_text.replace("may be used", "may not be used"), "BSD-3-Clause"),
        (
            "(The MIT License)"
            + MIT.replace("THE AUTHORS OR COPYRIGHT HOLDERS", "ANN"),
            "MIT",
        ),
        (single_name_text, None),
        (custom_holder_text.replace("IN NO EVENT", "IN ANY EVENT"), None),
    ]
    actual = scan_licenses(documents(enumerate(text for text, _ in cases)))
    assert rows(actual, "doc_id", "license") == [
        (n, spdx_id) for n, (_, spdx_id) in enumerate(cases)
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="the system has no licence texts"
)
def test_identifies_long_licenses_by_digest(documents):
    files = {name: name for name in ("Apache-2.0", "CC0-1.0", "MPL-1.1", "MPL-2.0")}
    files |= {
        name: f"{name}.0-only"
        for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    }
    files |= {name: f"{name}-only" for name in ("GFDL-1.2", "GFDL-1.3", "LGPL-2.1")}
    files["Artistic"] = "Artistic-1.0-Perl"
    full_texts = [
        ((SYSTEM_LICENSES / name).read_text(), spdx_id)
        for name, spdx_id in files.items()
    ]
    terms_only = [
        ("".join(t.partition("END OF TERMS AND CONDITIONS")[:2]), spdx_id)
        for t, spdx_id in full_texts
    ]
    reformatted = [
        (textwrap.indent(text.upper(), "# "), spdx_id) for text, spdx_id in full_texts
    ]
    modified = [(text.replace(" not ", " "), None) for text, _ in full_texts]
    cases = [*full_texts, *terms_only, *reformatted, *modified]
    actual = scan_licenses(documents(enumerate(text for text, _ in cases)))
    assert_rows_equal(
        actual.select("doc_id", "license"),
        [(n, spdx_id) for n, (_, spdx_id) in enumerate(cases)],
    )


def test_detects_headers_and_notices_in_edge_case_documents(documents):
    header = textwrap.indent(APACHE_HEADER, "# ", lambda line: True)
    long_text = (
        f"{header}\n" + "print(1)\n" * 50_000 + "// SPDX-License-Identifier: MIT"
    )
    input_rows = [
        (1, None),
        (2, ""),
        (3, "© 2020 Nobody\n---"),
        (4, long_text),
        (4, long_text),
        (None, MIT),
    ]
    actual = rows(
        scan_licenses(
            documents([*input_rows, (5, "Not released under the MIT License.")])
        )
    )
    assert actual[:3] == [
        (n, hashlib.sha256().hexdigest(), None, []) for n in (1, 2, 3)
    ]
    assert [row[2:] for row in actual[3:]] == [
        (None, ["Apache-2.0", "MIT"]),
        (None, []),
    ]
    assert rows(scan_licenses(documents([]))) == []


def test_loads_custom_licenses_from_folder(spark, documents, tmp_path, as_if_large):
    texts = {"Own-1.0": "Do as you\nplease.", "Same": "do as you please", "No": ""}
    for name, text in texts.items():
        (tmp_path / f"{name}.txt").write_text(text)
    known_digests = load_known_digests(spark).union(
        compute_license_digests(read_license_folder(spark, str(tmp_path)))
    )
    actual = scan_licenses(
        documents([(1, "DO AS YOU PLEASE!"), (2, MIT), (3, "")]), known_digests
    )
    assert rows(actual, "doc_id", "license") == [(1, "Own-1.0"), (2, "MIT"), (3, None)]


def generate_random_finding(rng):
    hex_value = "".join(rng.choices("0123456789abcdef", k=40))
    alphabet = string.ascii_letters + string.digits
    alphanumeric_value = "".join(rng.choices(alphabet, k=rng.randrange(12, 40)))
    placeholder = "_".join(
        rng.sample(["your", "api", "token", "here", "example", "insert"], 3)
    )
    path = rng.choice(["deploy/prod.env", "src/app.py", None])
    return rng.choice(
        [
            (hex_value, path, 'token = "', '"', True),
            (alphanumeric_value, path, "password=", " and", True),
            (alphanumeric_value, "tests/fixtures.py", "password=", " and", False),
            (hex_value, path, "see commit ", " for more", False),
            (placeholder, path, "password=", " and", False),
        ]
    )


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(1)
    return [generate_random_finding(rng) for _ in range(600)] + [
        (None,) * 5,
        (None,) * 4 + (False,),
    ]


@pytest.fixture(scope="module")
def forest(table, labelled):
    return fit_secret_filter(table(FINDING_SCHEMA, labelled))


def test_secret_filter_rejects_false_positives_on_held_out_findings(documents, forest):
    rng = random.Random(2)
    held_out = [generate_random_finding(rng) for _ in range(300)]
    docs = documents(
        (n, f"Some words {before}{value}{after}", None, path)
        for n, (value, path, before, after, _) in enumerate(held_out)
    )
    actual = scan_secrets(docs, forest)
    assert not any(
        operator in get_physical_plan(actual) for operator in ("Python", "UDF")
    )
    predictions = dict(rows(actual, "doc_id", "is_secret"))
    assert (
        sum(predictions[n] == finding[-1] for n, finding in enumerate(held_out)) >= 295
    )


def test_secret_filter_is_independent_of_partitioning(table, labelled, forest):
    assert (
        fit_secret_filter(table(FINDING_SCHEMA, labelled[::-1]).repartition(5))
        == forest
    )


def test_candidate_offsets_are_exact_in_edge_case_documents(documents):
    key = "AKIA" + "Q7" * 8
    token = "ghp_" + "a1B" * 12
    pem_block = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    text = (
        f"{key} 😀 "
        + "word " * 60_000
        + f"key: '{token}', S3_BACKUP_SERVICE_PASSWORD=hunter22\n"
    )
    text += f"{pem_block} 4111111111111111111111 abcdefghijklmnopqrstuvwxyz {key}"
    docs = documents([(1, text), (1, text), (2, None), (3, ""), (None, key)])
    expected = [
        (key, "aws_access_key"),
        (token, "github_token"),
        (pem_block, "private_key"),
    ]
    expected = [(1, text.index(value), value, kind) for value, kind in expected]
    expected += [(1, text.rindex(key), key, "aws_access_key")]
    expected += [(1, text.index("hunter22"), "hunter22", "assignment")]
    assert_rows_equal(
        find_candidates(docs).select("doc_id", "start", "value", "kind"), expected
    )


def test_features_match_manual_calculation(table):
    finding = table(
        FINDING_SCHEMA,
        [("yourKey_77", "docs/prod.md", "a test token: ", " commit", None)],
    )
    expected = (10, 4 / 10, 2 / 10, 8 / 10, 7 / 10, 0, 1.0, 1.0, 1, 1, 2)
    assert_rows_equal(with_features(finding).select(*FEATURES), [expected])


def test_redaction_masks_secrets_and_preserves_other_content(documents, forest):
    hex_value = "3f9a1c07be52d8467e0b9c31a5f2d6e84c7b019d"
    text = (
        f'é token = "{hex_value}" and password=Zx81kQp03LmA7 then, some words later, '
    )
    text += f"commit {hex_value}"
    docs = documents([(1, text), (2, None), (3, "password=your_token_here")])
    redacted = redact_secrets(docs, scan_secrets(docs, forest), mask="#")
    assert redacted.columns == docs.columns
    assert rows(redacted, "doc_id", "text") == [
        (1, f'é token = "#" and password=# then, some words later, commit {hex_value}'),
        (2, None),
        (3, "password=your_token_here"),
    ]


def test_untrained_filter_flags_every_candidate_as_secret(documents, table):
    untrained_filter = fit_secret_filter(table(FINDING_SCHEMA, []))
    actual = scan_secrets(documents([(1, "pwd=changeme")]), untrained_filter)
    assert rows(actual) == [(1, 4, 8, "assignment", 1.0, True)]
    assert rows(scan_secrets(documents([]), untrained_filter)) == []
