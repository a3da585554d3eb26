"""Export labels are unique, sheet-safe and at most 31 characters."""

from __future__ import annotations

from workpulse.operators.labels import employee_file_labels, unique_export_labels
from workpulse.sources import clean_tasks, schemas


def _tasks(spark, names):
    rows = [(i, "2024-01-01", "WFO", "E1", n, "p", "t", "a", "Low", "Completed", "n", None, None, 1.0, 50.0)
            for i, n in enumerate(names)]
    return clean_tasks(spark.createDataFrame(rows, schemas.RAW_TASKS))


def test_sheet_labels_for_names_equal_in_first_21_characters(spark):
    # Made-up names sharing their first 21 characters, plus sheet-unsafe ones.
    names = ["Alexandria Montgomery-Smith", "Alexandria Montgomery-Jones", "Alexandria Montgomery-Brown",
             "a/b*c?d:e[f]", "   ", "Short"]
    got = {r.name: r.label for r in unique_export_labels(_tasks(spark, names)).collect()}
    assert got["Alexandria Montgomery-Smith"] == "Alexandria Montgomery Dashboard"
    assert got["Alexandria Montgomery-Jones"] == "Alexandria Montgome 2 Dashboard"
    assert got["Alexandria Montgomery-Brown"] == "Alexandria Montgome 3 Dashboard"
    assert got["a/b*c?d:e[f]"] == "a_b_c_d_e_f_ Dashboard"
    assert "   " not in got
    labels = list(got.values())
    assert len(set(labels)) == len(labels) and all(len(x) <= 31 for x in labels)


def test_file_labels_number_collisions_by_first_appearance(spark):
    got = {r.name: (r.file_label, r.rows) for r in employee_file_labels(_tasks(spark, ["Ann!", "Ann?", "Ann!", "Bo"])).collect()}
    assert got == {"Ann!": ("Ann", 2), "Ann?": ("Ann 2", 1), "Bo": ("Bo", 1)}


def test_labels_stay_unique_when_a_name_looks_numbered(spark):
    # Made-up names: the second "Ann" variant is numbered "Ann 2", which is also a name.
    got = {r.name: r.file_label for r in employee_file_labels(_tasks(spark, ["Ann", "Ann!", "Ann 2", "Bo"])).collect()}
    assert got["Ann"] == "Ann" and got["Ann!"] == "Ann 2"
    assert len(set(got.values())) == len(got)
    long = ["Alexandria Montgomery-Smith", "Alexandria Montgomerz", "Alexandria Montgome 2"]
    labels = [r.label for r in unique_export_labels(_tasks(spark, long)).collect()]
    assert len(set(labels)) == len(labels) and all(len(x) <= 31 for x in labels)


def test_many_rivals_get_the_labels_of_one_by_one_assignment(spark):
    # Names made up for the test: most share 19 characters, some look numbered already.
    names = [f"Alexandria Montgome{a}{b}-{i}" for i, (a, b) in enumerate((a, b) for a in "abcdefgh " for b in "xyz 234567890" * 9)]
    names[5:5] = ["Alexandria Montgome 2", "Alexandria Montgom 12", "Alexandria Montgom 103", "Alexandria Mont"]
    taken = {}
    for name in names:
        label, k = name[:21] + " Dashboard", 1
        while label in taken.values():
            k += 1
            label = f"{name[:31][:21 - len(f' {k}')]} {k} Dashboard"
        taken[name] = label
    assert {r.name: r.label for r in unique_export_labels(_tasks(spark, names)).collect()} == taken
    files = {}
    for name in names:
        base = name.strip()
        label = next(x for x in [base, *(f"{base} {k}" for k in range(2, 2000))] if x not in files.values())
        files[name] = label
    assert {r.name: r.file_label for r in employee_file_labels(_tasks(spark, names)).collect()} == files
