"""Tests that LSH banding finds every license notice an exhaustive sliding-window search would."""

import random

import pyarrow.parquet as pq
import pytest

from issuetrail.llm.license_templates import TEMPLATES, LicenseTemplate
from issuetrail.llm.licenses import plan_bands, scan_licenses
from issuetrail.llm.queries import declared_licenses
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    random_text,
    sort_rows,
    with_conflicting_columns,
)


def make_shingles(text):
    words = text.split()
    return list(zip(words, words[1:], words[2:]))


@pytest.mark.parametrize("similarity", [0.03, 0.1, 0.3, 0.6])
def test_bands_meet_target_collision_probability(similarity):
    assert plan_bands(similarity, 1e-4).collision_probability(similarity) >= 1 - 1e-4


def test_distinguishes_similar_templates_at_any_offset(spark):
    rows = [
        (
            i,
            f"{random_text(i, i % 37)}\n{template.text.upper()}. {random_text(-i, i % 3 * 20)}",
        )
        for i, template in enumerate(TEMPLATES * 5)
    ]
    actual = scan_licenses(make_documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.licenses for row in actual] == [
        [template.license] for template in TEMPLATES * 5
    ]
    assert [row.notices[0][1:3] for row in actual] == [(1.0, i % 37) for i, _ in rows]


def test_corrupted_notices_match_by_exact_containment(spark):
    # Build synthetic templates, then corrupt copies of them by replacing random words.
    templates = [
        LicenseTemplate(f"terms-{size}", random_text(size, size))
        for size in (12, 30, 70, 400)
    ]
    rng, rows, expected = random.Random(0), [], []
    for i, template in enumerate(templates * 40):
        corrupted = " ".join(
            w if rng.random() > 0.06 else "x" for w in template.text.split()
        )
        rows.append(
            (
                i,
                f"{random_text(-i, rng.randrange(200))} {corrupted} {random_text(-i - 500, 30)}",
            )
        )
        template_shingles = set(make_shingles(template.text))
        containment = len(
            template_shingles.intersection(make_shingles(corrupted))
        ) / len(template_shingles)
        expected += [(i, template.license, containment)] * (containment >= 0.8)
    actual = scan_licenses(make_documents(spark, rows), templates).collect()
    assert 40 < len(expected) < 150
    assert sort_rows(
        (r.doc_id, *n[:2]) for r in actual for n in r.notices
    ) == sort_rows(expected)


def test_handles_edge_cases_and_multiple_notices(spark):
    two_notice_text = f"All rights reserved. {random_text(0, 200_000)} Released under the MIT License."
    docs = with_conflicting_columns(
        make_documents(spark, [*make_edge_case_rows(), (1, two_notice_text)])
    )
    actual = scan_licenses(docs).collect()
    assert len(actual) == docs.count()
    assert [list(map(tuple, row.notices)) for row in actual if row.licenses] == [
        [("LicenseRef-All-Rights-Reserved", 1.0, 0, 3), ("MIT", 1.0, 200_004, 200_008)]
    ]
    assert scan_licenses(make_documents(spark, [])).collect() == []
    assert scan_licenses(make_documents(spark, [(1, None)])).first().licenses == []
    with pytest.raises(ValueError):
        scan_licenses(docs, [LicenseTemplate("short", "two words")])


def test_detected_licenses_match_mentions_on_sample(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pandas()
    scanned = docs.merge(declared_licenses(spark, sample).toArrow().to_pandas())
    mentions_license = scanned.text.str.contains("License|rights reserved")
    assert (
        mentions_license.any()
        and (mentions_license == (scanned.licenses.map(len) > 0)).all()
    )
