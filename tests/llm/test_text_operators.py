"""Line dedup, licences, quality rules and the quality model on rows made up for these tests."""

from __future__ import annotations

import random
import re
import textwrap
from collections import Counter

from petromart.llm import licenses, quality_model
from petromart.llm.line_dedup import SpreadParams, boilerplate_report, remove_boilerplate
from petromart.llm.quality_rules import RuleParams, judge_documents, keep_good_documents

BANNER = "Accept all cookies to go on reading"


def prose(rng, n, words=("the", "plain", "story", "goes", "along", "many", "small", "roads", "until", "evening")):
    return " ".join(f"{rng.choice(words)}{rng.randrange(60)}" for _ in range(n))


def test_lines_on_many_sites_go_and_local_ones_stay(documents):
    rng = random.Random(1)
    rows = [(i, f"{prose(rng, 20)}\n  {BANNER.upper()} \n{prose(rng, 20)}\nonly shown on this single site", "en", f"s{i % 5}") for i in range(20)]
    rows += [(50, None, None, None), (51, "", "en", "s1"), (52, f"{prose(rng, 9)}\n{BANNER}", None, None), (53, BANNER, "en", "s1")]
    got = {r.doc_id: r for r in boilerplate_report(documents(rows), SpreadParams(min_sites=5)).collect()}
    for doc_id, text, *_ in rows[:20]:
        first, _, second, last = text.split("\n")
        assert got[doc_id].n_lines_removed == 2 and got[doc_id].text == f"{first}\n{second}" and last
    assert got[50].text is None and got[51].text == ""
    assert got[52].n_lines_removed == 1 and got[52].text == rows[22][1].split("\n")[0]
    assert got[53].n_lines_removed == 1 and got[53].text == ""
    assert boilerplate_report(documents(rows), SpreadParams(min_sites=6)).where("n_lines_removed > 0").count() == 0


def test_pages_of_mostly_boilerplate_are_cleaned_and_mirrors_count_once(documents):
    footer = "\n".join(f"{BANNER}, part {i} of a long footer" for i in range(4))
    rows = [(i, f"news {i}\n{footer}", "en", f"s{i}") for i in range(10)]
    mirrored = "a story that other sites copy\nwith its own second line"
    rows += [(100 + i, mirrored, "en", f"s{i}") for i in range(12)] + [(200 + i, f"{mirrored}\nfollow-up {i}", "en", "s1") for i in range(12)]
    rows += [(300, rows[9][1], "en", "s0")]  # the tenth site still counts when its page is mirrored
    got = {r.doc_id: r.text for r in boilerplate_report(documents(rows)).collect()}
    assert got == {i: f"news {i}" if i < 10 else "news 9" if i == 300 else text for i, text, *_ in rows}


def test_stories_stay_whole_under_the_headers_of_many_sites(documents):
    rng = random.Random(8)
    story = prose(rng, 200) + "\n" + prose(rng, 30)
    rows = [(i, f"The paper of town {i}\n{story}\nMore.\n}}", "en", f"s{i}") for i in range(12)]
    rows += [(100 + i, f"{prose(rng, 60)}\n{BANNER}\nMORE.\n}}", "en", f"s{i}") for i in range(12)]
    got = {r.doc_id: r.text for r in boilerplate_report(documents(rows)).collect()}
    for i, text, *_ in rows:
        assert got[i] == text.replace(f"\n{BANNER}", "").replace("\nMORE.", "").replace("\nMore.", "")


def test_lines_go_as_by_a_plain_count(documents):
    """Against a direct count: enough sites have the line, also when texts that several sites carry count once."""
    rng = random.Random(9)
    shared = [f"shared {i}" for i in range(12)] + ["ok", "---", "", " "]
    rows = [(i, "\n".join([f"own {i % 150}", *rng.sample(shared, 6)]), "en", rng.choice([*"abcdefghijklm", None])) for i in range(60)]
    rows += [(100 + i, rows[i][1], "en", "n") for i in range(10)]
    sites = {}
    for _, text, _, site in rows:
        for line in text.split("\n"):
            sites.setdefault(line, {}).setdefault(text, set()).update({site} - {None})
    voices = {line: len({next(iter(s)) if len(s) == 1 else text for text, s in held.items() if s}) for line, held in sites.items()}
    gone = {line for line, n in voices.items() if min(n, len(set().union(*sites[line].values()))) >= 12 and any(map(str.isalnum, line))}
    assert 0 < len(gone) < 13
    got = {r.doc_id: r.text for r in boilerplate_report(documents(rows), SpreadParams(min_sites=12)).collect()}
    assert got == {i: "\n".join(x for x in text.split("\n") if x not in gone) for i, text, *_ in rows}


def test_mirrored_pages_stay_whole_and_columns_pass_through(documents):
    page = "\n".join(f"line {i} of a page that many sites mirror" for i in range(8))
    rows = [(i, page, "en", f"s{i}") for i in range(12)] + [(99, "short", "en", "s1")] * 2
    df = documents(rows)
    out = remove_boilerplate(df)
    assert out.columns == df.columns and out.count() == 14
    assert {r.text for r in out.collect()} == {page, "short"} and out.where("n_chars <> length(text)").count() == 0
    assert remove_boilerplate(documents([])).count() == 0


def test_licences_match_whatever_case_punctuation_or_holder(documents):
    mit = next(t for name, t in licenses.KNOWN_LICENSES if name == "MIT" and "hereby" in t)
    rows = [(1, mit.replace("<year> <copyright holders>", "2019 Someone Else, Inc.").upper()), (2, f"Some page.\nreleased under the M.I.T license\nmore"),
            (3, "released under the MIT licence"), (4, mit[:400]), (5, None), (6, ""), (7, "x\nLicensed under CC BY-NC 4.0\nLicensed under the Apache Licence, version 2.0"),
            (7, "again")]
    got = [(r.doc_id, r.license_ids) for r in licenses.scan_licenses(documents(rows)).collect()]
    assert sorted(got) == [(1, ["MIT"]), (2, []), (3, ["MIT"]), (4, []), (5, []), (6, []), (7, ["Apache-2.0", "CC-BY-NC-4.0"]), (7, ["Apache-2.0", "CC-BY-NC-4.0"])]
    assert licenses.scan_licenses(documents([])).count() == 0


def test_full_licences_and_headers_of_several_lines(documents):
    wrap = lambda text, width: "\n".join(textwrap.fill(part, width) for part in text.split("\n\n"))
    known = [(name, text) for name, text in licenses.KNOWN_LICENSES if len(text) > 300]
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "MIT"} <= {name for name, _ in known}
    rows = [(i, wrap(text, 60 + i)) for i, (_, text) in enumerate(known)]
    rows += [(100 + i, "#!/bin/sh\n# Copyright 2020 Someone\n#\n" + textwrap.indent(wrap(text, 70), "#  ") + "\n\nimport os\n") for i, (_, text) in enumerate(known)]
    rows += [(200 + i, wrap(text, 70).rsplit(" ", 1)[0]) for i, (name, text) in enumerate(known) if name.startswith("BSD")]
    got = {r.doc_id: r.license_ids for r in licenses.scan_licenses(documents(rows)).collect()}
    for i, (name, _) in enumerate(known):
        assert name in got[i] and name in got[100 + i], name
    assert all(not ids for i, ids in got.items() if i >= 200)


def test_measures_equal_a_plain_count(documents):
    rng = random.Random(5)
    texts = [None, "", " ", "one", "a b", "a b c", "a a a a a", "a b c x a b c", "l\nl\n \n \nl\n", "é|ß  \x0bq\x0c#", "\u00a0 x\u2003y z"]
    texts += [" ".join(rng.choice("abcd") for _ in range(rng.randrange(3, 90))) for _ in range(40)] + ["w " * 20_000]
    got = {r.doc_id: r for r in judge_documents(documents(list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen, covered = Counter(zip(words, words[1:], words[2:])), set()
        for at in range(len(words) - 2):
            if seen[tuple(words[at:at + 3])] > 1:
                covered |= {at, at + 1, at + 2}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered),
                len(words) < 50 or 100 * len(covered) > 50 * len(words))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == want, text


def test_limits_follow_each_group(documents):
    rng = random.Random(2)
    rows = [(i, prose(rng, 80), "en", "prose") for i in range(60)]
    rows += [(100 + i, " | ".join(prose(rng, 1) for _ in range(80)), "en", "tables") for i in range(300)]  # tables are usual here
    rows += [(500, " | ".join(prose(rng, 1) for _ in range(80)), "fr", "prose"), (501, prose(rng, 80), None, None)]
    rows += [(1000 + i, prose(rng, 80), "fr", "prose") for i in range(60)]
    kept = {r.doc_id for r in keep_good_documents(documents(rows), RuleParams(language_weight=50)).collect()}
    assert kept == {r[0] for r in rows} - {500}


def test_rows_are_kept_by_their_own_text(documents):
    rng = random.Random(6)
    good = [prose(rng, 80) for _ in range(30)]
    rows = [(None if i < 10 else i, text) for i, text in enumerate(good)] + [(20, "too short"), (None, "short too"), (None, None)]
    df = documents(rows)
    out = keep_good_documents(df)
    assert out.columns == df.columns and sorted(r.text for r in out.collect()) == sorted(good)


def test_quality_model_on_held_out_labels(spark, documents):
    rng = random.Random(4)
    rows = [(i, prose(rng, 60) if i % 3 else "### ".join(prose(rng, 1).upper() for _ in range(60)), "en", f"s{i % 4}") for i in range(600)]
    rows += [(900, None, None, None), (901, "", "en", "s1")]
    df = documents(rows)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 300)] + [(301, None), (None, 1), (5, 1)], "doc_id long, quality int")
    model = quality_model.train_quality_model(df, labels)
    got = {r.doc_id: r for r in quality_model.score_documents(df, model).collect()}
    assert len(got) == 602
    right = [got[i].kept == (i % 3 > 0) for i in range(300, 600)]
    assert sum(right) >= 0.97 * len(right)
    stay = quality_model.keep_good_pages(df, model)
    assert stay.columns == df.columns and {r.doc_id for r in stay.collect()} == {i for i, r in got.items() if r.kept}


def test_views_teach_each_other(spark, documents):
    """With few labels, what the views lend each other makes them better on documents without labels."""
    rng = random.Random(7)
    rows = []
    for i in range(1500):
        good = i % 2
        words = [rng.choice(("amber birch cedar delta" if good ^ (rng.random() < 0.36) else "zinc yarn xylo wax").split()) for _ in range(40)]
        breaks = rng.choice((4, 5, 6, 7) if good else (6, 7, 8, 9))
        rows.append((i, "\n".join(" ".join(words[at::breaks]) for at in range(breaks)), "en", f"s{rng.randrange(3) + 2 * good}"))
    df = documents(rows)
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, quality int")

    def right(rounds):
        model = quality_model.train_quality_model(df, labels, quality_model.CoTrainingParams(rounds=rounds))
        scores = quality_model.score_documents(df, model).where("doc_id >= 80").collect()
        return model.lent, [sum((r[c] >= 0.5) == r.doc_id % 2 for r in scores) / len(scores) for c in ("text_score", "metadata_score", "score")]

    (_, alone), (lent, together) = right(0), right(2)
    assert all(min(pair) > 50 for pair in lent)
    assert together[2] > alone[2] and sum(together) > sum(alone)


def test_quality_model_without_labels_keeps_everything(spark, documents):
    df = documents([(1, "a"), (2, None)])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality_model.train_quality_model(df, labels)
    assert model is None and quality_model.keep_good_pages(df, model).count() == 2
    assert [r.kept for r in quality_model.score_documents(df, model).collect()] == [True, True]
