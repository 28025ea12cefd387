"""One function per named query: ``job(spark, source_dir) -> DataFrame``.

Each job reads the source tables stored under ``source_dir`` (one
``<name>.parquet`` per table), builds only what it needs as a lazy plan and
returns the result without collecting it.  Reports use their default
parameters: the period 2019-01-01 to 2020-12-31, no region filter, 2019 for
the death reports and 2020 for the survey's regional view.  The underlying
plan functions take those as arguments.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexagone.geography import ALL_REGIONS
from hexagone.plans import analytics, catalog, cleaning, cube, dashboard, dimensions, history, incremental, insurers
from hexagone.plans import prescriptions, quality, refresh, reports, stays
from hexagone.plans.cleaning import clean_staff_registry as _clean_registry
from hexagone.plans.cleaning import clean_survey as _clean_survey
from hexagone.plans.events import CONSULTATION, DECES, HOSPITALISATION, SATISFACTION, link_deaths
from hexagone.plans.reports import DEFAULT_DEATH_YEAR, DEFAULT_PERIOD, ILE_DE_FRANCE
from hexagone.plans.warehouse import DIMENSIONS, FACT, StoredWarehouse, Warehouse
from hexagone.sources import export, landing, undeclared
from hexagone.sources.lake import Lake
from hexagone.sources.storage import new_run_folder
from hexagone.streaming import consultations as stream_consultations
from hexagone.streaming import stays as stream_stays
from hexagone.streaming import upserts
from hexagone.sources.tables import FILE_FEEDS, OPERATIONAL_TABLES, SOURCE_TABLES, SourceTables


def warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse(SourceTables(spark, source_dir))


def _star(spark: SparkSession, source_dir: str, folder: str | None) -> Warehouse | StoredWarehouse:
    """The star that dashboard reports read: the one stored in ``folder``, or, without a folder, the sources' own.

    A folder that holds no star yet gets one first.
    """
    if folder is None:
        return warehouse(spark, source_dir)
    lake = Lake(spark, folder)
    paths = lake.current_paths()
    if paths.keys() >= {FACT, *DIMENSIONS}:
        return StoredWarehouse(spark, paths)
    return refresh.store_star(warehouse(spark, source_dir), lake)


# dimensions and events ---------------------------------------------------------------------------
def patient_dimension(spark, source_dir) -> DataFrame:
    """Patient dimension: the current row of each patient id, birth date parsed."""
    return warehouse(spark, source_dir).dim_patient


def diagnosis_dimension(spark, source_dir) -> DataFrame:
    """Diagnosis dimension: distinct (code, label) pairs with their 3-character category."""
    return warehouse(spark, source_dir).dim_diagnostic


def professional_dimension(spark, source_dir) -> DataFrame:
    """Professional dimension: staff table merged with the folded public registry."""
    return warehouse(spark, source_dir).dim_professionnel


def facility_dimension(spark, source_dir) -> DataFrame:
    """Facility dimension: one row per facility site with name, address and legal entity."""
    return warehouse(spark, source_dir).dim_etablissement


def location_dimension(spark, source_dir) -> DataFrame:
    """Place dimension from patient towns, facility towns and registry communes."""
    return warehouse(spark, source_dir).dim_localisation


def consultation_events(spark, source_dir) -> DataFrame:
    """Consultation events with calendar day, patient place, prescriptions and length."""
    return warehouse(spark, source_dir).events(CONSULTATION)


def hospitalisation_events(spark, source_dir) -> DataFrame:
    """Stay events, one per readable stay and insurer membership, ids from 2,000,000,001."""
    return warehouse(spark, source_dir).events(HOSPITALISATION)


def death_events(spark, source_dir) -> DataFrame:
    """Death events linked to patients and known places, ids from 3,000,000,001 in date order."""
    return warehouse(spark, source_dir).events(DECES)


def satisfaction_events(spark, source_dir) -> DataFrame:
    """Satisfaction events, one per distinct survey row with a score, ids from 4,000,000,001."""
    return warehouse(spark, source_dir).events(SATISFACTION)


def health_event_fact(spark, source_dir) -> DataFrame:
    """The 16-column health event fact, stored partitioned by event type."""
    lake = Lake(spark, new_run_folder(spark, "fact"))
    return refresh.store_fact(warehouse(spark, source_dir), lake)


def insurer_dimension(spark, source_dir) -> DataFrame:
    """Insurer dimension: the register's distinct rows with an id."""
    return dimensions.dim_insurer(SourceTables(spark, source_dir).mutuelle)


def refresh_insurer_register(spark, source_dir) -> DataFrame:
    """Rebuild and publish the insurer dimension unless it is in conflict; rows and events per insurer."""
    lake = Lake(spark, new_run_folder(spark, "insurers"))
    return insurers.refresh_insurers(SourceTables(spark, source_dir).mutuelle,
                                     warehouse(spark, source_dir).fact_without_ids, lake)


def patient_history(spark, source_dir) -> DataFrame:
    """Every version of each patient with the time during which it was valid."""
    return history.patient_history(SourceTables(spark, source_dir).patient)


def link_deaths_to_patients(spark, source_dir) -> DataFrame:
    """Death-register lines paired with patients of the same normalized identity."""
    w = warehouse(spark, source_dir)
    return link_deaths(w.sources.deces.distinct(), w.patients("nom", "prenom", "date_naissance"),
                       keep_unmatched=False)


def clean_survey(spark, source_dir) -> DataFrame:
    """Satisfaction survey with full-width text folded and counts and scores parsed."""
    return _clean_survey(SourceTables(spark, source_dir).recueil)


def clean_lexicon(spark, source_dir) -> DataFrame:
    """The survey's data dictionary with full-width characters folded."""
    return cleaning.clean_lexicon(SourceTables(spark, source_dir).lexique)


def labelled_survey_scores(spark, source_dir) -> DataFrame:
    """One row per survey line and criterion, labelled from the data dictionary."""
    return cleaning.labelled_scores(clean_survey(spark, source_dir), clean_lexicon(spark, source_dir))


def clean_staff_registry(spark, source_dir) -> DataFrame:
    """Public staff registry folded to ASCII so its ids and names join."""
    return _clean_registry(SourceTables(spark, source_dir).professionnel_sante)


# dashboard reports -------------------------------------------------------------------------------
def total_hospitalisations(spark, source_dir, star=None, period=DEFAULT_PERIOD, region=ALL_REGIONS) -> DataFrame:
    """Headline: stays in 2019-2020, all regions."""
    return reports.total_hospitalisations(_star(spark, source_dir, star), period=period, region=region)


def total_deaths(spark, source_dir, star=None, period=DEFAULT_PERIOD, region=ALL_REGIONS) -> DataFrame:
    """Headline: deaths in 2019-2020, all regions."""
    return reports.total_deaths(_star(spark, source_dir, star), period=period, region=region)


def mean_satisfaction(spark, source_dir, star=None) -> DataFrame:
    """Plain mean of the satisfaction score over all survey events."""
    return reports.mean_satisfaction(_star(spark, source_dir, star))


def facility_count(spark, source_dir, star=None) -> DataFrame:
    """Number of facility sites in the facility dimension."""
    return reports.facility_count(_star(spark, source_dir, star))


def daily_hospitalisations(spark, source_dir, star=None, period=DEFAULT_PERIOD, region=ALL_REGIONS) -> DataFrame:
    """Stays per calendar day in 2019-2020, in date order."""
    return reports.daily_hospitalisations(_star(spark, source_dir, star), period=period, region=region)


def hospitalisation_summary(spark, source_dir, star=None, period=DEFAULT_PERIOD, region=ALL_REGIONS) -> DataFrame:
    """Stays, mean length of stay and distinct patients in 2019-2020."""
    return reports.hospitalisation_summary(_star(spark, source_dir, star), period=period, region=region)


def regional_hospitalisation_summary(spark, source_dir) -> DataFrame:
    """Stays, mean length and distinct patients in Île-de-France, 2019-2020."""
    return reports.hospitalisation_summary(warehouse(spark, source_dir), region=ILE_DE_FRANCE)


def hospitalisations_by_sex(spark, source_dir, star=None, period=DEFAULT_PERIOD, region=ALL_REGIONS) -> DataFrame:
    """Stays of known patients per recorded sex, 2019-2020."""
    return reports.hospitalisations_by_sex(_star(spark, source_dir, star), period=period, region=region)


def hospitalisations_by_age(spark, source_dir, star=None, period=DEFAULT_PERIOD, region=ALL_REGIONS) -> DataFrame:
    """Stays of known patients per age band, 2019-2020, in band order."""
    return reports.hospitalisations_by_age(_star(spark, source_dir, star), period=period, region=region)


def hospitalisations_by_category(spark, source_dir, star=None, period=DEFAULT_PERIOD, region=ALL_REGIONS) -> DataFrame:
    """Top 20 diagnosis categories of stays, 2019-2020, with distinct patients."""
    return reports.hospitalisations_by_category(_star(spark, source_dir, star), period=period, region=region)


def consultations_by_category(spark, source_dir, star=None, period=DEFAULT_PERIOD, region=ALL_REGIONS) -> DataFrame:
    """Top 15 diagnosis categories of consultations, 2019-2020, with distinct patients."""
    return reports.consultations_by_category(_star(spark, source_dir, star), period=period, region=region)


def consultations_by_insurer(spark, source_dir, star=None, period=DEFAULT_PERIOD, region=ALL_REGIONS) -> DataFrame:
    """Consultations, patients, prescription lines and mean length per insurer, 2019-2020."""
    return reports.consultations_by_insurer(_star(spark, source_dir, star), period=period, region=region)


def consultations_by_specialty(spark, source_dir) -> DataFrame:
    """Consultations and distinct patients per staff specialty, all dates."""
    w = warehouse(spark, source_dir)
    return reports.consultations_by_specialty(w.current_consultations("Id_prof_sante", "Id_patient"),
                                              w.sources.professionnel_de_sante,
                                              w.sources.specialites)


def deaths_by_region(spark, source_dir, star=None, year=DEFAULT_DEATH_YEAR) -> DataFrame:
    """Deaths at known places per region in 2019."""
    return reports.deaths_by_region(_star(spark, source_dir, star), year=year)


def deaths_by_commune(spark, source_dir, star=None, region=ALL_REGIONS, year=DEFAULT_DEATH_YEAR) -> DataFrame:
    """Top 20 communes by deaths in 2019, namesakes merged."""
    return reports.deaths_by_commune(_star(spark, source_dir, star), region=region, year=year)


def regional_deaths_by_commune(spark, source_dir) -> DataFrame:
    """Top 20 Île-de-France communes by deaths in 2019."""
    return reports.deaths_by_commune(warehouse(spark, source_dir), region=ILE_DE_FRANCE)


def satisfaction_stats(spark, source_dir, star=None) -> DataFrame:
    """Count and rounded mean, minimum, maximum and deviation of survey scores."""
    return reports.satisfaction_stats(_star(spark, source_dir, star))


def death_intensity(spark, source_dir, star=None, year=DEFAULT_DEATH_YEAR) -> DataFrame:
    """The 13 regions shaded into classes 0-5 of their 2019 deaths."""
    return reports.death_intensity(_star(spark, source_dir, star), year=year)


def hospitalisation_sex_shares(spark, source_dir, star=None, period=DEFAULT_PERIOD, region=ALL_REGIONS) -> DataFrame:
    """Stays per sex with each sex's share of the rows shown."""
    return reports.hospitalisation_sex_shares(_star(spark, source_dir, star), period=period, region=region)


def death_commune_shares(spark, source_dir, star=None, year=DEFAULT_DEATH_YEAR) -> DataFrame:
    """Top 20 death communes of 2019 with their share of those twenty."""
    return reports.death_commune_shares(_star(spark, source_dir, star), year=year)


def filtered_dashboard_run(spark, source_dir, star=None, period=("2021-01-01", "2022-12-31"), region="Occitanie",
                           year=2021) -> DataFrame:
    """Every dashboard report for one period, region and year, read from the stored star."""
    stored = _star(spark, source_dir, star or new_run_folder(spark, "star"))
    return dashboard.dashboard_run(stored, period, region, int(year))


def health_event_cube(spark, source_dir) -> DataFrame:
    """Events, patients and days in hospital by year, region and category at every level of detail; stored."""
    lake, w = Lake(spark, new_run_folder(spark, "cube")), warehouse(spark, source_dir)
    run = lake.new_run()
    rows = cube.health_event_cube(w.fact_without_ids, w.calendar_start)
    lake.publish(run, {cube.CUBE_TABLE: lake.write_version(cube.CUBE_TABLE, rows, run)})
    return lake.table(cube.CUBE_TABLE)


# catalog reports ---------------------------------------------------------------------------------
def hospitalisation_rate_by_year(spark, source_dir) -> DataFrame:
    """Stays, distinct patients and stays per 100 patients per year, 2019-2020."""
    return catalog.hospitalisation_rate_by_year(SourceTables(spark, source_dir).hospitalisation)


def hospitalisation_share_by_sex(spark, source_dir) -> DataFrame:
    """Stays per patient sex with their share of all stays, 2019-2020."""
    w = warehouse(spark, source_dir)
    return catalog.hospitalisation_share_by_sex(w.sources.hospitalisation, w.patients("sexe"))


def hospitalisation_age_profile(spark, source_dir) -> DataFrame:
    """Stays per patient age band, 2019-2020."""
    w = warehouse(spark, source_dir)
    return catalog.hospitalisation_age_profile(w.sources.hospitalisation, w.patients("age"))


def top_hospitalisation_diagnoses(spark, source_dir) -> DataFrame:
    """Ten most frequent diagnosis labels of stays with their share, 2019-2020."""
    w = warehouse(spark, source_dir)
    return catalog.top_hospitalisation_diagnoses(w.sources.hospitalisation, w.dim_diagnostic)


def top_consultation_diagnoses(spark, source_dir) -> DataFrame:
    """Ten most frequent diagnosis labels of consultations with their share, 2019-2020."""
    w = warehouse(spark, source_dir)
    return catalog.top_consultation_diagnoses(w.current_consultations("Code_diag", "Date"), w.dim_diagnostic)


def consultation_rate_by_facility(spark, source_dir) -> DataFrame:
    """Consultations, patients and consultations per 100 patients per facility name."""
    w = warehouse(spark, source_dir)
    return catalog.consultation_rate_by_facility(
        w.current_consultations("Id_etablissement", "Id_patient", "Date"), w.dim_etablissement)


def consultations_by_profession(spark, source_dir) -> DataFrame:
    """Consultations and mean rating per registry profession and specialty."""
    w = warehouse(spark, source_dir)
    return catalog.consultations_by_profession(
        w.current_consultations("Id_prof_sante", "Note_satisfaction", "Date"), w.registry)


def top_professionals(spark, source_dir) -> DataFrame:
    """Twenty registry professionals with the most consultations in 2019-2020."""
    w = warehouse(spark, source_dir)
    return catalog.top_professionals(
        w.current_consultations("Id_prof_sante", "Note_satisfaction", "Date"), w.registry)


def registered_deaths_by_region(spark, source_dir) -> DataFrame:
    """Register deaths of 2019 per region of the place, unmapped places included."""
    return catalog.registered_deaths_by_region(SourceTables(spark, source_dir).deces)


def deaths_by_sex_and_age(spark, source_dir) -> DataFrame:
    """Register deaths of 2019-2020 per sex and age band at death."""
    return catalog.deaths_by_sex_and_age(SourceTables(spark, source_dir).deces)


def monthly_deaths(spark, source_dir) -> DataFrame:
    """Register deaths per month, 2019-2020."""
    return catalog.monthly_deaths(SourceTables(spark, source_dir).deces)


def monthly_hospitalisations(spark, source_dir) -> DataFrame:
    """Stays per month of admission, 2019-2020."""
    return catalog.monthly_hospitalisations(SourceTables(spark, source_dir).hospitalisation)


def satisfaction_by_region(spark, source_dir) -> DataFrame:
    """Mean overall score and respondents per survey region, 2020."""
    return catalog.satisfaction_by_region(warehouse(spark, source_dir).survey)


def satisfaction_by_criterion(spark, source_dir) -> DataFrame:
    """Mean score of each of the six care criteria, 2019-2020."""
    return catalog.satisfaction_by_criterion(warehouse(spark, source_dir).survey)


def yearly_satisfaction(spark, source_dir) -> DataFrame:
    """Mean overall survey score per evaluation year, 2019-2020."""
    return catalog.yearly_satisfaction(warehouse(spark, source_dir).survey)


def facility_performance(spark, source_dir) -> DataFrame:
    """Stays, weighted mean survey score and distinct staff per facility name and region."""
    w = warehouse(spark, source_dir)
    return catalog.facility_performance(w.sources.hospitalisation, w.dim_etablissement, w.survey, w.registry)


def facilities_by_type(spark, source_dir) -> DataFrame:
    """Facility counts per type with the mean score of their legal entities."""
    w = warehouse(spark, source_dir)
    return catalog.facilities_by_type(w.sources.etablissement_sante, w.survey)


def workforce_by_profession(spark, source_dir) -> DataFrame:
    """Registry rows and distinct communes per profession and specialty."""
    return catalog.workforce_by_profession(warehouse(spark, source_dir).registry)


def overview_metrics(spark, source_dir) -> DataFrame:
    """Four headline counts: stays, deaths, facility sites and registry rows."""
    s = SourceTables(spark, source_dir)
    return catalog.overview_metrics(s.hospitalisation, s.deces, s.etablissement_sante, s.professionnel_sante)


# operational analytics ---------------------------------------------------------------------------
def approx_distinct_patients_by_category(spark, source_dir) -> DataFrame:
    """Estimated distinct patients per diagnosis category (HyperLogLog++)."""
    return analytics.approx_distinct_patients_by_category(
        warehouse(spark, source_dir).current_consultations("Code_diag", "Id_patient"))


def approx_frequent_diagnoses(spark, source_dir) -> DataFrame:
    """Diagnosis categories holding at least 1% of coded consultations."""
    return analytics.approx_frequent_diagnoses(warehouse(spark, source_dir).current_consultations("Code_diag"))


def approx_stay_length_quantiles(spark, source_dir) -> DataFrame:
    """Median and 90th percentile of length of stay per category (quantile sketch)."""
    return analytics.approx_stay_length_quantiles(SourceTables(spark, source_dir).hospitalisation)


def consultation_duration_by_specialty(spark, source_dir) -> DataFrame:
    """Consultation length statistics per staff specialty."""
    w = warehouse(spark, source_dir)
    return analytics.consultation_duration_by_specialty(
        w.current_consultations("Id_prof_sante", "Heure_debut", "Heure_fin"),
        w.sources.professionnel_de_sante, w.sources.specialites,
    )


def prescriptions_per_consultation(spark, source_dir) -> DataFrame:
    """Number of consultations per count of prescription lines."""
    w = warehouse(spark, source_dir)
    numbers = w.sources.consultation.select("Num_consultation").distinct()
    return analytics.prescriptions_per_consultation(numbers, w.sources.prescription)


def stays_by_insurer(spark, source_dir) -> DataFrame:
    """Stays, patients and mean length per insurer through memberships, 2019-2020."""
    w = warehouse(spark, source_dir)
    return analytics.stays_by_insurer(w.sources.hospitalisation, w.patients(), w.sources.adher)


def readmissions_within_30_days(spark, source_dir) -> DataFrame:
    """Stays per diagnosis category that begin within 30 days after an earlier stay ends."""
    return analytics.readmissions(SourceTables(spark, source_dir).hospitalisation)


def stays_by_facility_and_month(spark, source_dir) -> DataFrame:
    """Stays and their mean length per facility site and month of admission, 2019-2020."""
    return analytics.stays_by_site_and_month(SourceTables(spark, source_dir).hospitalisation,
                                             facility_dimension(spark, source_dir))


def daily_bed_census(spark, source_dir) -> DataFrame:
    """Occupied beds per facility site and day, 2019-2020."""
    return stays.daily_bed_census(SourceTables(spark, source_dir).hospitalisation)


def anonymous_stay_extract(spark, source_dir) -> DataFrame:
    """Stays without identities, withheld where fewer than five patients share year, sex and age band."""
    w = warehouse(spark, source_dir)
    return stays.anonymous_stays(w.sources.hospitalisation, w.patients("sexe", "age"))


def medicines_prescribed_together(spark, source_dir) -> DataFrame:
    """Per pair of medicines: consultations that have both, and those that have each."""
    return prescriptions.medicines_together(SourceTables(spark, source_dir).prescription)


def death_linkage_by_year(spark, source_dir) -> DataFrame:
    """Register deaths per year and how many link to a patient."""
    w = warehouse(spark, source_dir)
    return analytics.death_linkage_by_year(w.sources.deces, w.patients("nom", "prenom", "date_naissance"))


def patient_version_conflicts(spark, source_dir) -> DataFrame:
    """Patient ids held in more than one snapshot row, with what differs."""
    return analytics.patient_version_conflicts(SourceTables(spark, source_dir).patient)


def late_consultation_corrections(spark, source_dir) -> DataFrame:
    """Consultations entered or corrected more than 30 days late, per month."""
    return analytics.late_consultation_corrections(warehouse(spark, source_dir).current_consultations("Date"))


# integrity checks and refresh --------------------------------------------------------------------
def check_primary_keys(spark, source_dir) -> DataFrame:
    """NULL or repeated primary keys of the seven star tables."""
    lake = Lake(spark, new_run_folder(spark, "warehouse"))
    return quality.check_primary_keys(refresh.stored_tables(warehouse(spark, source_dir), lake))


def check_foreign_keys(spark, source_dir) -> DataFrame:
    """Fact foreign key values missing from their dimension."""
    w = warehouse(spark, source_dir)
    dims = {name: getattr(w, name) for name in DIMENSIONS}
    return quality.check_foreign_keys(w.fact_without_ids, dims)


def check_not_null(spark, source_dir) -> DataFrame:
    """NULL counts of the required columns of the star."""
    lake = Lake(spark, new_run_folder(spark, "warehouse"))
    return quality.check_not_null(refresh.stored_tables(warehouse(spark, source_dir), lake))


def refresh_warehouse(spark, source_dir, star=None) -> DataFrame:
    """Build, stage, check and publish the star; one status row per table."""
    lake = Lake(spark, star or new_run_folder(spark, "warehouse"))
    return refresh.refresh_warehouse(warehouse(spark, source_dir), lake)


# landing, profiling and export -------------------------------------------------------------------
def snapshot_operational_tables(spark, source_dir) -> DataFrame:
    """Copy the seven operational tables into a new lake; status and rows per table."""
    lake = Lake(spark, new_run_folder(spark, "lake"))
    report = landing.snapshot_tables(spark, SourceTables(spark, source_dir).table, OPERATIONAL_TABLES, lake)
    return report.to_frame(spark, "table_name string, status string, row_count bigint")


def land_file_feeds(spark, source_dir) -> DataFrame:
    """Land the five file feeds with declared schemas; rows and columns per feed."""
    sources = SourceTables(spark, source_dir)
    lake = Lake(spark, new_run_folder(spark, "lake"))
    report = landing.land_feeds(spark, {name: sources.path(name) for name in FILE_FEEDS}, lake)
    return report.to_frame(spark, "source string, rows_read bigint, column_count int")


def land_undeclared_feed(spark, source_dir) -> DataFrame:
    """Land the staff activities, finding each column's type from all its values."""
    name = "activite_professionnel_sante"
    lake = Lake(spark, new_run_folder(spark, "lake"))
    return undeclared.land_undeclared(spark, name, SourceTables(spark, source_dir).table(name), lake)


def profile_tables(spark, source_dir) -> DataFrame:
    """Row count, column count and first columns of each source table."""
    return export.profile_tables(spark, SourceTables(spark, source_dir).table, SOURCE_TABLES)


def consultations_as_json(spark, source_dir) -> DataFrame:
    """Each consultation row as a JSON object with ISO dates and explicit nulls."""
    return export.rows_to_json(SourceTables(spark, source_dir).consultation, key="Num_consultation")


def quarantine_unreadable_stays(spark, source_dir) -> DataFrame:
    """Stay rows with an unreadable admission date or length, with the reason."""
    lake = Lake(spark, new_run_folder(spark, "lake"))
    split = analytics.quarantine_stays(SourceTables(spark, source_dir).hospitalisation, lake)
    return split.quarantined


# incremental loads and streams -------------------------------------------------------------------
def _arriving(source_dir, name) -> str:
    """A stream's path to one table, a single file or a folder of part files.

    A stream can't read a plain file path; as a pattern it stands for either.
    """
    return f"{source_dir.rstrip('/')}/{{{name}.parquet}}"


def upsert_consultations(spark, source_dir) -> DataFrame:
    """Merge consultation extracts into a current table, latest version per number."""
    lake = Lake(spark, new_run_folder(spark, "current"))
    return upserts.upsert(spark, _arriving(source_dir, "consultation"), lake, "consultation", "Num_consultation", "Date_maj")


def upsert_patients(spark, source_dir) -> DataFrame:
    """Merge patient extracts into a current table, latest version per id."""
    lake = Lake(spark, new_run_folder(spark, "current"))
    return upserts.upsert(spark, _arriving(source_dir, "patient"), lake, "patient", "Id_patient", "Date_maj")


def streaming_daily_consultations(spark, source_dir) -> DataFrame:
    """Running consultations per day and category from the consultation stream."""
    lake = Lake(spark, new_run_folder(spark, "stream"))
    return stream_consultations.daily_consultations(spark, _arriving(source_dir, "consultation"), lake)


def streaming_stay_admissions(spark, source_dir) -> DataFrame:
    """Running admissions per day from the stay stream, each stay counted once."""
    lake = Lake(spark, new_run_folder(spark, "stream"))
    return stream_stays.stay_admissions(spark, _arriving(source_dir, "hospitalisation"), lake)


def incremental_event_refresh(spark, source_dir, since="2024-01-01") -> DataFrame:
    """Apply the consultations entered since a day to the stored events of all earlier ones; changes per year."""
    w = warehouse(spark, source_dir)
    lake = Lake(spark, new_run_folder(spark, "events"))
    entered = F.col("Date_maj") >= F.lit(since).cast("timestamp_ntz")
    for name, rows in (("stock", w.sources.consultation.where(~entered)), ("extrait", w.sources.consultation.where(entered))):
        incremental.apply_extract(lake, name, rows, w.sources.prescription, w.patients("code_postal"))
    return incremental.changes_by_year(lake, "extrait")
