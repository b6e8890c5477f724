"""Results do not depend on the session time zone or on ANSI mode."""

from __future__ import annotations

from curbside.plans import citations, lines, text


def test_time_results_ignore_session_zone(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    jobs = [lines.window_stats_by_code, lines.late_line_audit, text.word_count_feed, citations.tickets_by_weekday]
    before = [sorted(map(tuple, job(spark, data_dir).collect()), key=repr) for job in jobs]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        after = [sorted(map(tuple, job(spark, data_dir).collect()), key=repr) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert after == before


def test_results_ignore_ansi_mode(spark, data_root):
    from curbside.plans import records

    data_dir = f"{data_root}/odd"
    jobs = [lines.parse_citation_lines, citations.total_fines, records.read_record_files, records.record_decode_quarantine, citations.tickets_by_weekday]
    before = [sorted(map(tuple, job(spark, data_dir).collect()), key=repr) for job in jobs]
    mode = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false" if mode == "true" else "true")
        after = [sorted(map(tuple, job(spark, data_dir).collect()), key=repr) for job in jobs]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", mode)
    assert after == before
