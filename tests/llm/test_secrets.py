"""Secret scan on made-up credentials and look-alikes."""

from __future__ import annotations

import random

from curbside.llm.secrets import _measured, find_candidates, fit_secret_model, scan_secrets


def _made_up(seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(60):
        rows.append((f"text password={rng.getrandbits(72):018x} more", 1))
        rows.append((f"see order number {rng.randrange(10**14, 10**15)} of the day", 0))
    return rows


def test_forest_removes_false_positives(spark):
    def table(rows):
        return spark.createDataFrame([(i, t, "s", y) for i, (t, y) in enumerate(rows)], "doc_id long, text string, source string, secret int")

    train, test = table(_made_up(1)), table(_made_up(2))
    labels = find_candidates(train).join(train.select("doc_id", "secret"), "doc_id")
    got = {r.doc_id: r for r in scan_secrets(test, fit_secret_model(labels, train)).collect()}
    assert len(got) == 120
    assert sum(got[i].secret == y for i, (_, y) in enumerate(_made_up(2))) >= 118
    odd = [None, "", "plain words only", "aa1234567890bb", 'token = "' + "a1" * 5000 + '"', "x=abcdefghijk1 y=abcdefghijk2"]
    rows = scan_secrets(table([(t, 0) for t in odd]).drop("source"), fit_secret_model(labels, train)).collect()
    assert sorted((r.doc_id, r.number, len(r.value)) for r in rows) == [(3, 0, 14), (4, 0, 10_000), (5, 0, 12), (5, 1, 12)]


def _candidates(spark, text):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    return [(r.value, r.before) for r in find_candidates(docs).orderBy("number").collect()]


def test_neighbouring_keys_are_all_found(spark):
    # Made-up keys.
    keys = [f"k{i}madeupkey{i}" for i in range(10, 16)]
    for sign in " ", "\n":
        assert _candidates(spark, sign.join(keys)) == list(zip(keys, ["", *(key + sign for key in keys)]))
    # Here each key but the first is also the start of a longer value assigned to the one before it.
    rest = [(value, keys[i - 1] + ":") for i in range(1, 6) for value in dict.fromkeys([":".join(keys[i:]), keys[i]])]
    assert _candidates(spark, ":".join(keys)) == [(keys[0], ""), *rest]


def test_assigned_values_of_any_form_are_found(spark):
    # Made-up passwords.
    text = """password=hunter2, password="correcthorsebattery" pass: 'two words' user=me&pin=p.4!s@s$&x
    {"token": "ab\\"c:d"} secret = c2VjcmV0== key:a=b:c. db://me:my.pass@host <b>pin: 77</b>"""
    found = {value for value, _ in _candidates(spark, text)}
    assert found >= {"hunter2", "correcthorsebattery", "two words", "me", "p.4!s@s$&x", 'ab\\"c:d', "c2VjcmV0==", "a=b:c", "my.pass@host", "77"}
    assert _candidates(spark, "password=hunter2") == [("hunter2", "password=")]
    assert _candidates(spark, "a madeupkey123: no = ") == [("madeupkey123", "a "), ("no", "madeupkey123: ")]
    assert _candidates(spark, """password     => 'x y'""") == [("x y", "password     => '")]
    assert len(_candidates(spark, "a=" * 50_000 + "b" + ":." * 50_000)) >= 50_000


def test_dictionary_holds_words_of_all_texts(spark):
    # Made-up keys and texts.
    texts = ["the configuration of a backup", "key=k1madeupkey77", "see k2madeupkey88", None, ""]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    findings = find_candidates(docs).selectExpr("*", "cast(doc_id = 1 as int) secret")
    model = fit_secret_model(findings, docs)
    assert {"configuration", "backup"} <= set(model.dictionary)
    alike = findings.limit(1).selectExpr("'Configuration_backup_2024' value", "before", "path")
    assert _measured(alike, model.dictionary).first().dictionary == 19 / 25


def test_one_label_or_no_findings(spark):
    # Made-up keys.
    docs = spark.createDataFrame([(1, "key=k1madeupkey77"), (2, None)], "doc_id long, text string")
    for label, rows in ((1, docs), (0, docs), (0, docs.limit(0))):
        model = fit_secret_model(find_candidates(rows).selectExpr("*", f"{label} AS secret"), rows)
        assert [(r.value, r.probability, r.secret) for r in scan_secrets(docs, model).collect()] == [("k1madeupkey77", label, label)]
        assert scan_secrets(docs.limit(0), model).count() == 0
