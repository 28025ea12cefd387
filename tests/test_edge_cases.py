"""Hand-computed edge cases of the catalog reports and the consultation build."""

import datetime

from hexagone.plans import catalog, dimensions, events
from hexagone.plans.cleaning import survey_columns

STAYS = ("Id_hospitalisation bigint, Id_patient bigint, Code_diagnostic string, date_entree string, "
         "Jour_Hospitalisation string, etablissement_id string")


def test_eleven_single_stay_labels_give_ten_rows_of_nine_percent(spark):
    stays = spark.createDataFrame(
        [(i, 1, f"A{i:02d}", "2019-06-01", "1", None) for i in range(11)], STAYS)
    diag = dimensions.dim_diagnosis(spark.createDataFrame(
        [(f"A{i:02d}", f"Label {i:02d}") for i in range(11)], "Code_diag string, Diagnostic string"))
    rows = catalog.top_hospitalisation_diagnoses(stays, diag).collect()
    assert [(r.diagnostic, r.nombre_hospitalisations, r.pourcentage) for r in rows] == [
        (f"Label {i:02d}", 1, 9.09) for i in range(10)]


def test_empty_survey_period_gives_six_null_criteria(spark):
    cols = survey_columns()
    empty = spark.createDataFrame([], ", ".join(
        f"{c} {'int' if c.startswith('nb_rep') else 'double' if c.startswith('score') else 'string'}" for c in cols))
    rows = catalog.satisfaction_by_criterion(empty).collect()
    assert len(rows) == 6 and all(r.score_moyen is None for r in rows)
    assert {r.critere for r in rows} == {"Accueil", "Soins infirmiers", "Soins médicaux", "Chambre", "Repas", "Sortie"}


def test_consultation_outside_the_calendar_without_prescriptions_is_kept(spark):
    consultations = spark.createDataFrame(
        [(1, 7, "A01", "p1", 3, datetime.date(2014, 12, 31), "23:50:00", "00:10:00", None, None,
          datetime.datetime(2015, 1, 1))],
        "Num_consultation bigint, Id_patient bigint, Code_diag string, Id_prof_sante string, Id_mut bigint, "
        "Date date, Heure_debut string, Heure_fin string, Id_etablissement string, Note_satisfaction int, "
        "Date_maj timestamp")
    prescription = spark.createDataFrame([(2,)], "Num_consultation bigint")
    patients = spark.createDataFrame([], "id_patient bigint, code_postal string")
    row = events.consultation_events(consultations, prescription, patients).first()
    assert (row.id_evenement, row.id_temps, row.nombre_prescriptions, row.code_lieu,
            row.duree_consultation_minutes, row.nombre_consultation) == (1, None, 0, None, -1420, 1)
