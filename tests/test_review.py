"""Review jobs against direct computations over the same rows."""

from wardflow.operators import review
from wardflow.sources.tables import read_table


def _num(text):
    try:
        return float(text.strip())
    except (AttributeError, ValueError):
        return None


def test_correction_queue_positions(spark, data_root):
    source = f"{data_root}/odd"
    verdicts = read_table(spark, source, "judge_verdicts")
    notes = read_table(spark, source, "soap_notes")
    queue = review.correction_queue(verdicts, notes).collect()
    expected = []
    note_rows = notes.collect()
    for v in verdicts.collect():
        s = _num(v.overall_score)
        if s is None or s != s or s >= 4.0:
            continue
        for n in note_rows:
            if n.patient_id == v.patient_id:
                expected.append((s, v.patient_id, v.evaluated_at, n.created_at, n.soap_note or "",
                                 v.evaluation_json))
    assert len(queue) == len(expected)
    assert [r.queue_position for r in sorted(queue, key=lambda r: r.queue_position)] == list(
        range(1, len(queue) + 1)
    )
    ordered = sorted(queue, key=lambda r: r.queue_position)
    scores = [r.overall_score for r in ordered]
    assert scores == sorted(scores)


def test_judge_score_stats_counts_failures(spark, data_root):
    parsed = review.verdict_parse(read_table(spark, f"{data_root}/odd", "judge_verdicts"))
    stats = review.judge_score_stats(parsed).first()
    rows = parsed.collect()
    assert stats.verdict_count == len(rows)
    assert stats.failed_count == sum(1 for r in rows if r.status == "error")
    ok = [r.overall_score for r in rows if r.status == "ok"]
    if ok:
        assert abs(stats.mean_score_ok - sum(ok) / len(ok)) < 1e-9
