import random
import re

from koinonia.llm import license_scan


def brute_force(rows, notices):
    """Notices of which any stretch of text as long as two notices holds enough three-word runs."""
    def runs(text):
        w = re.findall(r"[^\W_]+", (text or "").lower())
        return [tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []

    found = set()
    for i, text in rows:
        own = runs(text)
        for name, notice in notices.items():
            want = set(runs(notice))
            if any(100 * len(want & set(own[j : j + len(want)])) >= 80 * len(want) for j in range(len(own))):
                found.add((i, name))
    return found


def test_finds_every_notice_and_nothing_else(spark, documents):
    random.seed(6)
    word = lambda: random.choice(["license", "the", "under", "public", "of", "version", "rights", "a", "b", "c"])
    rows = [(1, None), (2, ""), (3, "all rights"), (4, "All Rights, reserved!"), (5, "reserved rights all")]
    for i in range(10, 150):
        text = [word() for _ in range(random.randint(0, 60))]
        for notice in random.sample(sorted(license_scan.NOTICES.values()), random.randint(0, 2)):
            text.insert(random.randint(0, len(text)), notice.upper() if i % 2 else notice)
        rows.append((i, " ".join(text)))
    got = license_scan.scan(documents(rows), license_scan.templates(spark)).collect()
    want = brute_force(rows, license_scan.NOTICES)
    assert len(want) > 100
    assert {(r["id"], r["license"]) for r in got} == want
    assert all(0.8 <= r["found"] <= 1 and r["first_word"] >= 0 for r in got)


def test_standard_texts_and_headers_are_found_as_themselves(spark, documents):
    texts = [*license_scan.full_texts().items(), *license_scan.WORDINGS]
    texts.append(("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version."""))
    rows = [(i, f"Some words before. {text}\nAnd some after.") for i, (_, text) in enumerate(texts)]
    found = license_scan.scan(documents(rows), license_scan.templates(spark)).collect()
    got = {i: {r["license"] for r in found if r["id"] == i} for i in range(len(texts))}
    assert {i: names for i, names in got.items() if names != {texts[i][0]}} == {}


def test_changed_notice_and_many_templates(spark, documents, monkeypatch):
    monkeypatch.setattr(license_scan, "TOGETHER", 30)
    words = [f"term{i}" for i in range(40)]
    notices = {"long": " ".join(words), "short": "free to use", "one": "Unlicensed"}
    changed = " ".join(["x"] * 33 + words[:30] + ["other"] + words[31:])
    rows = [(1, changed), (2, " ".join(words[:25])), (3, "Free to use."), (4, "unlicensed"), (1, "free to use")]
    got = license_scan.scan(documents(rows), license_scan.templates(spark, notices)).collect()
    assert {(r["id"], r["license"]) for r in got} == {(1, "long"), (3, "short"), (4, "one"), (1, "short")}


def test_empty_table(spark, documents):
    assert license_scan.scan(documents([(1, "x")]).limit(0), license_scan.templates(spark)).count() == 0
