"""Dimension and event builds on small inputs written by the tests."""

import datetime

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hexagone.operators import gapless_ids, latest_version
from hexagone.plans import dimensions, events, reports
from hexagone.plans.cleaning import clean_survey, survey_columns

PATIENT = ("Id_patient bigint, Nom string, Prenom string, Sexe string, Age int, Groupe_sanguin string, "
           "Ville string, Code_postal string, Pays string, Date string, Date_maj timestamp")


def ts(*a):
    return datetime.datetime(*a)


def test_dim_patient_keeps_latest_version(spark):
    # Patients, towns and dates made up for the test.
    rows = [
        (1, "Dupont", "Jean", "M", 40, "A+", "Lyon", "69001", "France", "1980-01-02", ts(2020, 1, 1)),
        (1, "Dupont", "Jean", "M", 40, "A+", "Lyon", "69001", "France", "1980-01-02", ts(2020, 1, 1)),
        (2, "Martin", "Anne", "F", 30, "O+", "Lyon", "69002", "France", "20/06/1990", ts(2019, 1, 1)),
        (2, "Martin", "Anne", "F", 30, "O+", "Bron", "69500", "France", "20/06/1990", ts(2021, 1, 1)),
    ]
    dim = dimensions.dim_patient(spark.createDataFrame(rows, PATIENT)).orderBy("id_patient").collect()
    assert [(r.id_patient, r.ville, r.date_naissance) for r in dim] == [
        (1, "Lyon", datetime.date(1980, 1, 2)), (2, "Bron", None)
    ]


def test_dim_patient_subset_matches_full(spark, small_dir):
    patient = spark.read.parquet(f"{small_dir}/patient.parquet")
    full = dimensions.dim_patient(patient).select("id_patient", "code_postal", "date_naissance")
    part = dimensions.dim_patient(patient, ["code_postal", "date_naissance"])
    assert sorted(full.collect()) == sorted(part.collect())


def test_location_takes_greatest_value_per_column(spark):
    patient = spark.createDataFrame(
        [(1, None, None, None, None, None, "Lyon", "69001", "FR", None, ts(2020, 1, 1)),
         (2, None, None, None, None, None, "Bron", "69001", "France", None, ts(2020, 1, 1)),
         (3, None, None, None, None, None, None, "69002", "France", None, ts(2020, 1, 1))], PATIENT)
    sites = spark.createDataFrame([], "code_postal string, commune string, pays string")
    registry = spark.createDataFrame([("Paris",), (None,)], "commune string")
    got = dimensions.dim_location(patient, sites, registry).orderBy("code_lieu").collect()
    assert [tuple(r) for r in got] == [("69001", "Lyon", "Lyon", "France"), ("Paris", "Paris", "Paris", "FR")]


def test_professional_merge_prefers_operational_values(spark):
    # Staff and registry rows made up for the test.
    staff = spark.createDataFrame(
        [("1", None, "Jean", "Dr", "Médecin", "SP01", "Civil")],
        "Identifiant string, Nom string, Prenom string, Civilite string, Profession string, "
        "Code_specialite string, Categorie_professionnelle string")
    registry = spark.createDataFrame(
        [("1", "M", "C", "DURAND", "Jean", "Lyon", "Infirmier", "Soins", "RPPS", None),
         ("2", "Mme", "C", "LEROY", "Léa", "Bron", "Sage-femme", "Obstétrique", "RPPS", None)],
        "identifiant string, civilite string, categorie_professionnelle string, nom string, prenom string, "
        "commune string, profession string, specialite string, type_identifiant string, etablissement_id string")
    specialites = spark.createDataFrame([("SP01", "Médecine générale")], "Code_specialite string, Specialite string")
    got = {r.identifiant: r for r in dimensions.dim_professional(staff, registry, specialites).collect()}
    assert (got["1"].nom, got["1"].civilite, got["1"].specialite, got["1"].code_specialite) == (
        "DURAND", "Dr", "Médecine générale", "SP01")
    assert (got["2"].nom, got["2"].specialite, got["2"].code_specialite) == ("LEROY", "Obstétrique", None)


def test_calendar_dimension(spark):
    cal = dimensions.dim_calendar(spark)
    first, last = cal.orderBy("id_temps").first(), cal.orderBy(F.desc("id_temps")).first()
    assert cal.count() == 3653
    assert (first.date_complete, first.jour_semaine, first.semaine_annee, first.nom_mois) == (
        datetime.date(2015, 1, 1), "Jeudi", 1, "Janvier")
    assert (last.id_temps, last.date_complete, last.jour_semaine, last.semaine_annee, last.annee) == (
        3653, datetime.date(2024, 12, 31), "Mardi", 1, 2024)


def test_gapless_ids_match_a_global_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("hot"), (F.col("id") * 7919 % 5000).alias("v"))
    df = df.unionByName(spark.createDataFrame([(0, 10**9)], "hot long, v long"))
    ours = gapless_ids(df, ["hot", "v"], 100, "rid", partitions=6)
    brute = df.withColumn("rid", (F.row_number().over(Window.orderBy("hot", "v")) + 100).cast("long"))
    assert sorted(ours.collect()) == sorted(brute.collect())


def test_gapless_ids_on_empty_input(spark):
    df = spark.createDataFrame([], "a long")
    assert gapless_ids(df, ["a"], 0, "rid").count() == 0


def test_latest_version_with_null_fields(spark):
    df = spark.createDataFrame([(1, None, ts(2020, 1, 1)), (1, "b", ts(2021, 1, 1)), (2, None, ts(2020, 1, 1))],
                               "k long, v string, t timestamp")
    got = sorted(tuple(r) for r in latest_version(df, "k", "t").collect())
    assert got == [(1, "b", ts(2021, 1, 1)), (2, None, ts(2020, 1, 1))]


def test_survey_cleaning_drops_no_row(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/recueil.parquet")
    clean = clean_survey(raw)
    assert clean.columns == survey_columns()
    assert clean.count() == raw.count()


def _stays_input(spark):
    # Stays, patients and memberships made up for the test.
    hosp = spark.createDataFrame(
        [(10, 1, "A01", "2019-05-01", "abc", "s1"), (10, 1, "A01", "2019-05-01", "abc", "s1"),
         (11, 99, "B02", "2019-06-01", " 3", "s1"), (12, 1, "C03", "2019-02-30", "2", "s1")],
        "Id_hospitalisation bigint, Id_patient bigint, Code_diagnostic string, date_entree string, "
        "Jour_Hospitalisation string, etablissement_id string")
    patients = spark.createDataFrame([(1, "75001")], "id_patient bigint, code_postal string")
    adher = spark.createDataFrame([(1, 5), (1, 6), (1, 6), (99, 7)], "Id_patient bigint, Id_mut bigint")
    return hosp, patients, adher


def test_stay_events_fan_out_per_insurer(spark):
    hosp, patients, adher = _stays_input(spark)
    rows = events.hospitalisation_events(hosp, patients, adher).orderBy("id_evenement").collect()
    assert [(r.id_evenement, r.id_patient, r.id_mutuelle, r.code_lieu, r.duree_hospitalisation_jours)
            for r in rows] == [
        (2000000001, 1, 5, "75001", None),
        (2000000002, 1, 6, "75001", None),
        (2000000003, None, None, None, 3),
    ]


def test_death_events_link_namesakes_and_places(spark):
    # Register lines and patients made up for the test.
    deces = spark.createDataFrame(
        [(" dupont ", "jean", "1950-01-01", "2019", "69001", "M"),
         ("X", "Y", None, "2019-03", "69001", "F"),
         ("Martin", "Léa", "1960-01-01", "2020-05-06", "99999", "F")],
        "nom string, prenom string, date_naissance string, date_deces string, code_lieu_deces string, sexe string")
    patients = spark.createDataFrame(
        [(1, "DUPONT", "Jean", datetime.date(1950, 1, 1)), (2, "Dupont", "JEAN", datetime.date(1950, 1, 1))],
        "id_patient bigint, nom string, prenom string, date_naissance date")
    places = spark.createDataFrame([("69001",)], "code_lieu string")
    rows = events.death_events(deces, patients, places).orderBy("id_evenement").collect()
    assert [(r.id_evenement, r.id_patient, r.code_lieu, r.id_temps) for r in rows] == [
        (3000000001, 1, "69001", 1462), (3000000002, 2, "69001", 1462), (3000000003, None, None, 1953),
    ]


class _Fake:
    """A minimal warehouse holding hand-made fact rows."""

    def __init__(self, spark, fact_rows):
        self.spark = spark
        self.calendar_start = datetime.date(2015, 1, 1)
        self.calendar_days = 3653
        self._fact = events.conform(
            spark.createDataFrame(fact_rows, "t string, id_temps int, code_lieu string, n int, s double"),
            "X", id_temps="id_temps", code_lieu="code_lieu", nombre_hospitalisation="n",
            nombre_deces="n", score_satisfaction="s",
        )

    def fact_of(self, kind):
        return self._fact


def test_headline_totals_are_zero_when_empty(spark):
    w = _Fake(spark, [("X", 1, "75001", 1, None)])
    assert reports.total_hospitalisations(w, period=("2030-01-01", "2030-12-31")).first().total == 0
    summary = reports.hospitalisation_summary(w, period=("2030-01-01", "2030-12-31")).first()
    assert tuple(summary) == (0, 0.0, 0)


def test_satisfaction_stats_on_three_scores(spark):
    w = _Fake(spark, [("X", None, None, 0, 70.0), ("X", None, None, 0, 80.0), ("X", None, None, 0, 90.0)])
    assert tuple(reports.satisfaction_stats(w).first()) == (3, 80.0, 70.0, 90.0, 10.0)
    w1 = _Fake(spark, [("X", None, None, 0, 70.0)])
    assert tuple(reports.satisfaction_stats(w1).first()) == (1, 70.0, 70.0, 70.0, None)
