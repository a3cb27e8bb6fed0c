from cardwise.llm.license_texts import LICENSES
from cardwise.llm.licenses import scan_licenses

from .conftest import prose


def test_variants_of_a_license_are_recognised(spark):
    mit = next(text for name, text in LICENSES if name == "MIT")
    changed = ("Copyright (c) 2021 Somebody\n\n" + mit.upper().replace("SUBLICENSE", "sub-license")
               .replace("NONINFRINGEMENT", "non-infringement").replace("\n", "\r\n\r\n").replace('"', "''"))
    texts = [mit, changed, mit + " And more.", mit.replace("free of charge", "for a fee"),
             prose(1, 40) + "\nLicenced under the Apache Licence, version 2.0\n" + prose(2, 9), "all rights reserved", "", None,
             "Copyright 2020 X", "x" * 10000, prose(3, 30) + " All rights reserved."]
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)] + [(0, mit, "z")], "doc_id long, text string, digest string")
    got = sorted(tuple(r) for r in scan_licenses(docs).collect())
    assert got == [(0, "MIT", True), (0, "MIT", True), (1, "MIT", True), (4, "Apache-2.0", False), (5, "all-rights-reserved", True)]
    assert scan_licenses(docs.limit(0)).collect() == []


def test_every_known_text_finds_itself(spark):
    docs = spark.createDataFrame(list(enumerate(t for _, t in LICENSES)), "doc_id long, text string")
    got = {(r.doc_id, r.license_id) for r in scan_licenses(docs).where("whole_text").collect()}
    assert got == {(i, name) for i, (name, _) in enumerate(LICENSES)}


def test_long_licenses_are_recognised_whole(spark):
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC-BY-SA-4.0", "CC0-1.0", "Unlicense"]
    texts = [max((text for known, text in LICENSES if known == name), key=len, default="") for name in names]
    assert all(len(text) > 1000 for text in texts)
    copies = [text.replace("\n", "\r\n").replace("http:", "https:").upper() for text in texts]
    docs = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    assert {(r.doc_id, r.license_id) for r in scan_licenses(docs).where("whole_text").collect()} == set(enumerate(names))
