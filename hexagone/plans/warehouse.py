"""The star schema, built lazily from the sources or read from storage."""

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexagone.functions import CALENDAR_DAYS, CALENDAR_START
from hexagone.functions.calendar import as_date
from hexagone.operators import deal_out, latest_version
from hexagone.plans import dimensions, events
from hexagone.plans.cleaning import clean_staff_registry, clean_survey
from hexagone.sources.tables import SourceTables

DIMENSIONS = [
    "dim_temps", "dim_patient", "dim_diagnostic", "dim_professionnel",
    "dim_etablissement", "dim_localisation",
]
FACT = "fait_evenement_sante"

# Primary key of each warehouse table.
PRIMARY_KEYS = {
    "dim_temps": "id_temps",
    "dim_patient": "id_patient",
    "dim_diagnostic": "code_diag",
    "dim_professionnel": "identifiant",
    "dim_etablissement": "identifiant_organisation",
    "dim_localisation": "code_lieu",
    FACT: "id_evenement",
}

# Fact foreign keys and the dimension column each refers to.
FOREIGN_KEYS = [
    ("id_temps", "dim_temps", "id_temps"),
    ("id_patient", "dim_patient", "id_patient"),
    ("code_diag", "dim_diagnostic", "code_diag"),
    ("id_professionnel", "dim_professionnel", "identifiant"),
    ("id_etablissement", "dim_etablissement", "identifiant_organisation"),
    ("code_lieu", "dim_localisation", "code_lieu"),
]


class Warehouse:
    """Dimensions and events derived from the source tables, as lazy plans.

    Nothing runs until a report triggers an action; a report reading one
    event type only plans that type's build.  ``calendar_start`` and
    ``calendar_days`` bound the calendar dimension.
    """

    def __init__(self, sources: SourceTables, calendar_start=CALENDAR_START,
                 calendar_days: int = CALENDAR_DAYS):
        self.sources = sources
        self.spark = sources.spark
        self.calendar_start = as_date(calendar_start)
        self.calendar_days = calendar_days

    # current versions and cleaned feeds -------------------------------------------------
    @cached_property
    def consultations(self) -> DataFrame:
        """Current version of each consultation number."""
        return self._current(self.sources.consultation)

    def _current(self, consultations: DataFrame) -> DataFrame:
        """The newest version of each consultation.

        A consultation has few versions, so combining them before the shuffle would save
        nothing and fill the memory of the tasks that read the table.
        """
        return latest_version(deal_out(consultations, "Num_consultation"), "Num_consultation", "Date_maj")

    def current_consultations(self, *cols) -> DataFrame:
        """Current consultations reduced to the number and ``cols``.

        The version is chosen over only the columns a report reads, so the
        scan of the largest table prunes every other column.
        """
        if not cols:
            return self.consultations
        keep = ["Num_consultation", "Date_maj"] + [c for c in cols if c not in ("Num_consultation", "Date_maj")]
        return self._current(self.sources.consultation.select(*keep))

    def patients(self, *cols) -> DataFrame:
        """The patient dimension reduced to its key and ``cols``."""
        return dimensions.dim_patient(self.sources.patient, cols)

    @cached_property
    def registry(self) -> DataFrame:
        return clean_staff_registry(self.sources.professionnel_sante)

    @cached_property
    def survey(self) -> DataFrame:
        return clean_survey(self.sources.recueil)

    # dimensions -------------------------------------------------------------------------
    @cached_property
    def dim_temps(self) -> DataFrame:
        return dimensions.dim_calendar(self.spark, self.calendar_start, self.calendar_days)

    @cached_property
    def dim_patient(self) -> DataFrame:
        return dimensions.dim_patient(self.sources.patient)

    @cached_property
    def dim_diagnostic(self) -> DataFrame:
        return dimensions.dim_diagnosis(self.sources.diagnostic)

    @cached_property
    def dim_professionnel(self) -> DataFrame:
        return dimensions.dim_professional(
            self.sources.professionnel_de_sante, self.registry, self.sources.specialites
        )

    @cached_property
    def dim_etablissement(self) -> DataFrame:
        return dimensions.dim_facility(self.sources.etablissement_sante)

    @cached_property
    def dim_localisation(self) -> DataFrame:
        return dimensions.dim_location(
            self.sources.patient, self.sources.etablissement_sante, self.registry
        )

    # events -----------------------------------------------------------------------------
    def events(self, event_type: str, numbered: bool = True) -> DataFrame:
        """One event type's fact rows; ``numbered=False`` leaves ``id_evenement`` NULL."""
        s, start, days = self.sources, self.calendar_start, self.calendar_days
        if event_type == events.CONSULTATION:
            return events.consultation_events(self.consultations, s.prescription, self.patients("code_postal"),
                                              start, days)
        if event_type == events.HOSPITALISATION:
            return events.hospitalisation_events(s.hospitalisation, self.patients("code_postal"), s.adher,
                                                 start, days, numbered)
        if event_type == events.DECES:
            return events.death_events(s.deces, self.patients("nom", "prenom", "date_naissance"),
                                       self.dim_localisation, start, days, numbered)
        if event_type == events.SATISFACTION:
            return events.satisfaction_events(self.survey, numbered)
        raise ValueError(f"unknown event type {event_type!r}")

    def fact_of(self, event_type: str) -> DataFrame:
        """Fact rows of one event type for reports, which never read the event id."""
        return self.events(event_type, numbered=False)

    @property
    def fact(self) -> DataFrame:
        """The whole 16-column fact: the union of the four event builds."""
        return reduce(DataFrame.unionByName, [self.events(t) for t in events.EVENT_TYPES])

    @property
    def fact_without_ids(self) -> DataFrame:
        """The fact with NULL event ids, for work that does not read them."""
        return reduce(DataFrame.unionByName, [self.events(t, numbered=False) for t in events.EVENT_TYPES])

    def table(self, name: str) -> DataFrame:
        return self.fact if name == FACT else getattr(self, name)


class StoredWarehouse:
    """A published star schema read back from Parquet.

    ``paths`` maps each table name to its folder.  The fact is partitioned by
    event type and year, so ``fact_of`` reads only that type's files.
    """

    def __init__(self, spark, paths: dict, calendar_start=CALENDAR_START, calendar_days: int = CALENDAR_DAYS):
        self.spark = spark
        self.paths = paths
        self.calendar_start = as_date(calendar_start)
        self.calendar_days = calendar_days

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.paths[name])

    def __getattr__(self, name):
        if name in DIMENSIONS:
            return self.table(name)
        raise AttributeError(name)

    @property
    def fact(self) -> DataFrame:
        return self.table(FACT)

    def patients(self, *cols) -> DataFrame:
        return self.table("dim_patient").select("id_patient", *cols)

    def fact_of(self, event_type: str) -> DataFrame:
        return self.fact.where(F.col("type_evenement") == event_type)
