"""Hand-worked rows for stays by day, anonymous stays, patient versions, medicines, survey labels and undeclared feeds."""

import datetime

from hexagone.plans import cleaning, history, prescriptions, stays
from hexagone.sources.lake import Lake
from hexagone.sources.landing import SUMMARY_TABLE, snapshot_tables
from hexagone.sources.undeclared import land_undeclared

STAYS = "Id_hospitalisation long, Id_patient long, Code_diagnostic string, date_entree string, " \
        "Jour_Hospitalisation string, etablissement_id string"


def bag(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_beds_by_day(spark):
    rows = spark.createDataFrame([
        (1, 1, "A", "2018-12-30", "4", "s1"),             # two of its days lie in the period
        (2, 1, "A", "2019-01-02", "1", "s1"),
        (2, 1, "A", "2019-01-02", "1", "s1"),             # resent
        (3, 2, "A", "2019-01-04", " 2.5", "s1"),          # three days, the last after the period
        (4, 2, "A", "2019-01-05", "2147483647", None),    # longer than a date can tell
        (5, 2, "A", "2019-01-01", "0", "s1"), (6, 2, "A", "2019-01-01", "-3", "s1"), (7, 2, "A", "2019-01-01", None, "s1"),
        (8, 2, "A", "2019-02-30", "3", "s1"), (9, 2, "A", "2019-01-06", "3", "s1"), (10, 2, "A", "2010-01-01", "3", "s1"),
    ], STAYS)
    day = lambda n: datetime.date(2019, 1, n)
    assert bag(stays.daily_bed_census(rows, ("2019-01-01", "2019-01-05")).collect()) == bag([
        ("s1", day(1), 1), ("s1", day(2), 2), ("s1", day(4), 1), ("s1", day(5), 1), (None, day(5), 1)])


def test_small_groups_are_withheld(spark):
    people = spark.createDataFrame([(1, None, 40), (2, None, 41), (3, "F", 40), (4, "F", 70)], "id_patient long, sexe string, age int")
    rows = spark.createDataFrame([
        (1, 1, "A001", "2019-01-01", "4", "s"), (2, 2, "B", "2019-05-01", "x", "s"), (3, 1, "A001", "2019-01-01", "4", "s"),
        (4, 3, "C", "2019-01-01", "1", "s"), (5, 3, "C", "2019-01-02", "1", "s"),   # one patient is no group
        (6, 2, "B", "2020-01-01", "1", "s"), (7, 9, "B", "2019-01-01", "1", "s"), (8, None, "B", "2019-01-01", "1", "s"),
    ], STAYS)
    released = stays.anonymous_stays(rows, people, smallest_group=2)
    assert released.columns == ["annee", "sexe", "tranche_age", "categorie_diagnostic", "duree_jours"]
    assert bag(released.collect()) == bag([(2019, None, "36-50", "A00", 4)] * 2 + [(2019, None, "36-50", "B", None)])


def test_patient_versions(spark):
    at = lambda day: datetime.datetime(2020, 1, day)
    rows = spark.createDataFrame([(1, "b", at(5)), (1, "a", at(1)), (1, "a", at(1)), (1, "b", at(9)), (2, None, at(3))],
                                 "Id_patient long, Ville string, Date_maj timestamp_ntz")
    versions = history.patient_history(rows)
    assert bag(versions.collect()) == bag([
        (1, "a", at(1), at(5), False), (1, "b", at(5), at(9), False), (1, "b", at(9), None, True), (2, None, at(3), None, True)])
    then = lambda moment: bag((r.Id_patient, r.Ville) for r in history.patients_at(versions, moment).collect())
    assert then(datetime.datetime(2020, 1, 4, 23)) == bag([(1, "a"), (2, None)])
    assert then(at(5)) == bag([(1, "b"), (2, None)]) and then(datetime.datetime(2019, 12, 31)) == []


def test_medicines_of_one_consultation(spark):
    lines = [(1, "b"), (1, "a"), (1, "a"), (1, None), (2, "a"), (2, "b"), (3, "a"), (4, "a"), (4, "B"), (5, None)]
    lines += [(6, f"m{i:04d}") for i in range(200)]      # a very long prescription
    found = bag(prescriptions.medicines_together(spark.createDataFrame(lines, "Num_consultation long, Code_medicament string")).collect())
    assert [r for r in found if not r[0].startswith("m")] == [("B", "a", 1, 1, 4), ("a", "b", 2, 4, 2)]
    assert len(found) == 2 + 200 * 199 // 2


def test_survey_scores_get_their_labels(spark, small_dir):
    survey = cleaning.clean_survey(spark.read.parquet(f"{small_dir}/recueil.parquet"))
    words = spark.createDataFrame([("ｓｃｏｒｅ＿ａｌｌ＿ｒｅａ＿ａｊｕｓｔ", "Total"), ("score_all_rea_ajust", "Global"), ("score_all_rea_ajust", None),
                                   ("SCORE_repas_rea_ajust", "Repas")], "name string, label string")
    rows = cleaning.labelled_scores(survey, cleaning.clean_lexicon(words)).collect()
    lines = survey.distinct().collect()
    assert len(rows) == 7 * len(lines)
    assert {(r.critere, r.libelle) for r in rows} == {("all", "Global")} | {(c, None) for c in cleaning.SURVEY_CRITERIA}
    assert bag((r.finess_geo, r.score, r.reponses) for r in rows if r.critere == "repas") == bag(
        (x.finess_geo, x.score_repas_rea_ajust, x.nb_rep_score_repas_rea_ajust) for x in lines)


def test_undeclared_feed_types(spark, scratch):
    columns = {
        "whole": ["1", "-20", "", None], "zero": ["0", "-0", "5", "7"], "code": ["1000", "01000", "2", "3"],
        "wide": ["9223372036854775808", "1", "2", "3"], "part": ["0.8", "1", "-2.50", None], "comma": ["0,8", "1", "2", "3"],
        "day": ["2020-02-29", None, "2021-01-01", ""], "no_day": ["2021-02-29", None, None, None],
        "padded": [" 1", "2", "3", "4"], "empty": ["", None, "", None], "a.b": ["x", "x", "x", "x"],
    }
    feed = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"`{c}` string" for c in columns))
    lake = Lake(spark, scratch)
    for _ in range(2):
        report = land_undeclared(spark, "feed", feed, lake).collect()
    assert [r.position for r in report] == list(range(1, 12)) and [r.column_name for r in report] == list(columns)
    assert [(r.column_type, r.filled_values) for r in report] == [
        ("bigint", 2), ("bigint", 4), ("string", 4), ("double", 4), ("double", 3), ("string", 4), ("date", 2), ("string", 1),
        ("string", 4), ("string", 0), ("string", 4)]
    landed = lake.table("feed")
    assert landed.dtypes == [(r.column_name, r.column_type) for r in report] and landed.count() == 4
    assert bag(landed.select("whole", "day").collect()) == bag([
        (1, datetime.date(2020, 2, 29)), (-20, None), (None, datetime.date(2021, 1, 1)), (None, None)])


def test_snapshot_summary_is_stored(spark, small_dir, scratch):
    lake = Lake(spark, scratch)
    snapshot_tables(spark, lambda name: spark.read.parquet(f"{small_dir}/{name}.parquet"), ["patient", "nothing"], lake)
    rows = {r.table_name: r for r in lake.table(SUMMARY_TABLE).collect()}
    assert len(rows["patient"].sample_rows) == 5 and "Id_patient" in rows["patient"].sample_rows[0]
    assert rows["nothing"].status == "failed" and rows["nothing"].row_count is None and rows["nothing"].error
