"""The conversion context: every crosswalk, map, event set and table as a lazy DataFrame.

A :class:`Conversion` is built from source tables (and optionally stored crosswalks and
maps). Asking for a table composes the plan of everything it needs; nothing runs until an
action or a write. All partners go through one plan, and every key join includes
``partner``.
"""

from __future__ import annotations

import datetime as _dt
from collections import ChainMap
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.operators import crosswalks as K
from harmonia.operators import drugs as D
from harmonia.operators import entities as E
from harmonia.operators import events as C
from harmonia.operators import routing as T
from harmonia.operators import supplementary as X
from harmonia.operators import vocabulary as V
from harmonia.registry import DEFAULT_PARTNERS, validate_registry
from harmonia.schemas import EMPTY_TABLES, empty_table
from harmonia.sources.tables import TableSet

CROSSWALKS = (
    "ids_person", "ids_provider", "ids_care_site", "ids_visit", "ids_location", "ids_address",
    "ids_diagnosis", "ids_procedures", "ids_lab_result", "ids_lab_procedure", "ids_specimen",
    "ids_vital", "ids_prescribing", "ids_death_cause",
)
CONCEPT_MAPS = (
    "source_concept_map", "condition_standard_map", "drug_standard_map", "measurement_standard_map",
    "observation_standard_map", "procedure_standard_map", "specialty_source_map", "specialty_standard_map",
)
SUPPLEMENTARY = (
    "demographic_supplementary", "encounter_supplementary", "diagnosis_supplementary",
    "procedures_supplementary", "lab_result_cm_supplementary", "prescribing_supplementary",
    "death_cause_supplementary", "provider_supplementary", "vital_supplementary",
    "lds_address_history_supplementary",
)
TARGET_TABLES = (
    "person", "provider", "location", "care_site", "visit_occurrence", "specimen", "drug_exposure",
    "condition_occurrence", "procedure_occurrence", "measurement", "observation",
)

# Sources not every partner delivers, and what each adds when it is present.
OPTIONAL_CROSSWALKS = {  # crosswalk: the source table it is minted from
    "ids_med_admin": "med_admin", "ids_dispensing": "dispensing", "ids_immunization": "immunization",
    "ids_condition": "condition", "ids_obs_clin": "obs_clin", "ids_obs_gen": "obs_gen",
    "ids_enrollment": "enrollment", "ids_pro_cm": "pro_cm",
}
OPTIONAL_EVENT_SOURCES = ("condition", "obs_clin", "obs_gen")
OPTIONAL_TARGETS = {  # target table: the source tables it needs
    "observation_period": ("enrollment",),
    "death": ("death", "death_cause"),
    "cdm_source": ("harvest", "vocabulary"),
}
OPTIONAL_SUPPLEMENTARY = {  # supplementary table: (source table, its own crosswalk or None)
    "condition_supplementary": ("condition", "ids_condition"),
    "obs_clin_supplementary": ("obs_clin", "ids_obs_clin"),
    "obs_gen_supplementary": ("obs_gen", "ids_obs_gen"),
    "dispensing_supplementary": ("dispensing", "ids_dispensing"),
    "med_admin_supplementary": ("med_admin", "ids_med_admin"),
    "immunization_supplementary": ("immunization", "ids_immunization"),
    "death_supplementary": ("death", None),
}


def default_run_timestamp() -> _dt.datetime:
    return _dt.datetime.now().replace(microsecond=0)


class Conversion:
    """Lazily built crosswalks, maps, staged events and target tables for all partners.

    ``sources`` maps table names to DataFrames (a :class:`TableSet` reads them on demand);
    ``stored`` holds crosswalks and maps written by an earlier job, which then take the
    place of recomputing them. ``mint_in_place`` gives fact rows their ids without building
    their crosswalks (same ids, fewer shuffles); it suits deliveries whose fact keys are
    known to be unique, since every copy of a key meets in one task. Units of results are looked up in
    a built-in list; ``vocabulary_units`` adds the vocabulary's UCUM concepts, and ``site_units`` (partner,
    unit_source_value, unit_concept_id) holds the sites' own units, which go before both.
    """

    def __init__(self, spark: SparkSession, sources: Mapping[str, DataFrame],
                 run_timestamp: _dt.datetime | None = None, partners: Mapping[str, int] | None = None,
                 stored: Mapping[str, DataFrame] | None = None, vocabulary_units: bool = False,
                 mint_in_place: bool = False, site_units: DataFrame | None = None):
        self.spark = spark
        self.site_units = site_units
        self.mint_in_place = mint_in_place
        self.vocabulary_units = vocabulary_units
        self.sources = sources
        self.run_ts = run_timestamp or default_run_timestamp()
        self.partners = validate_registry(partners or DEFAULT_PARTNERS)
        self.stored = dict(stored or {})

    @classmethod
    def from_path(cls, spark: SparkSession, root: str, **kwargs) -> Conversion:
        return cls(spark, TableSet(spark, root), **kwargs)

    def src(self, name: str) -> DataFrame:
        return self.sources[name]

    def has(self, name: str) -> bool:
        return name in self.sources

    def _stored_or(self, name: str, build) -> DataFrame:
        return self.stored[name] if name in self.stored else build()

    # Crosswalks ------------------------------------------------------------------------
    @cached_property
    def ids_person(self):
        return self._stored_or("ids_person", lambda: K.ids_person(self.src("demographic"), self.partners))

    @cached_property
    def ids_provider(self):
        return self._stored_or("ids_provider", lambda: K.ids_provider(self.src("provider"), self.partners))

    @cached_property
    def ids_visit(self):
        return self._stored_or("ids_visit", lambda: K.ids_visit(self.src("encounter"), self.partners))

    @cached_property
    def ids_care_site(self):
        return self._stored_or("ids_care_site", lambda: K.ids_care_site(self.src("encounter"), self.partners))

    @cached_property
    def ids_location(self):
        return self._stored_or("ids_location", lambda: K.ids_location(
            self.src("encounter"), self.src("lds_address_history"), self.partners))

    @cached_property
    def ids_address(self):
        return self._stored_or("ids_address", lambda: K.ids_address(self.src("lds_address_history"), self.partners))

    @cached_property
    def ids_diagnosis(self):
        return self._stored_or("ids_diagnosis", lambda: K.ids_diagnosis(self.src("diagnosis"), self.partners))

    @cached_property
    def ids_procedures(self):
        return self._stored_or("ids_procedures", lambda: K.ids_procedures(self.src("procedure_records"), self.partners))

    @cached_property
    def ids_lab_result(self):
        return self._stored_or("ids_lab_result", lambda: K.ids_lab_result(self.src("lab_result_cm"), self.partners))

    @cached_property
    def ids_lab_procedure(self):
        return self._stored_or("ids_lab_procedure",
                               lambda: K.ids_lab_procedure(self.src("lab_result_cm"), self.partners))

    @cached_property
    def ids_specimen(self):
        return self._stored_or("ids_specimen", lambda: K.ids_specimen(self.src("lab_result_cm"), self.partners))

    @cached_property
    def ids_vital(self):
        return self._stored_or("ids_vital", lambda: K.ids_vital(self.src("vital"), self.partners))

    @cached_property
    def ids_prescribing(self):
        return self._stored_or("ids_prescribing", lambda: K.ids_prescribing(self.src("prescribing"), self.partners))

    @cached_property
    def ids_death_cause(self):
        return self._stored_or("ids_death_cause", lambda: K.ids_death_cause(self.src("death_cause"), self.partners))

    @cached_property
    def patient_location(self):
        return self._stored_or("patient_location", lambda: K.patient_location(
            self.src("lds_address_history"), self.ids_location))

    def crosswalk(self, name: str) -> DataFrame:
        if name in OPTIONAL_CROSSWALKS:
            return self._stored_or(name, lambda: getattr(K, name)(self.src(OPTIONAL_CROSSWALKS[name]),
                                                                   self.partners))
        return getattr(self, name)

    def delivered_crosswalks(self) -> tuple[str, ...]:
        """Every crosswalk this delivery's sources give: the common ones and the optional ones present."""
        return CROSSWALKS + tuple(n for n, table in OPTIONAL_CROSSWALKS.items() if self.has(table))

    def own_ids(self, name: str):
        """Ids for a fact stager: the stored or built crosswalk ``name``, or a step minting them in place."""
        if name in self.stored or not self.mint_in_place:
            return self.crosswalk(name)
        return K.ids_in_place(name, self.partners)

    # Concept maps ----------------------------------------------------------------------
    @cached_property
    def source_concept_map(self):
        return self._stored_or("source_concept_map", lambda: V.source_concept_map(self.src("concept")))

    def standard_map(self, domain: str) -> DataFrame:
        name = f"{domain.lower()}_standard_map"
        return self._stored_or(name, lambda: V.standard_map_for(
            self.source_concept_map, self.src("concept_relationship"), domain))

    @cached_property
    def condition_standard_map(self):
        return self._stored_or("condition_standard_map", lambda: V.condition_standard_map(
            self.source_concept_map, self.src("concept_relationship")))

    @cached_property
    def specialty_source_map(self):
        return self._stored_or("specialty_source_map", lambda: V.specialty_source_map(self.src("concept")))

    @cached_property
    def specialty_standard_map(self):
        return self._stored_or("specialty_standard_map", lambda: V.specialty_standard_map(
            self.src("concept"), self.src("concept_relationship")))

    def concept_map(self, name: str) -> DataFrame:
        if name.endswith("_standard_map") and not name.startswith(("condition", "specialty")):
            return self.standard_map(name[: -len("_standard_map")].capitalize())
        return getattr(self, name)

    @cached_property
    def routing_map(self):
        if "routing_map" in self.stored:
            return self.stored["routing_map"]
        parts = []
        for domain in V.ROUTED_DOMAINS:
            s = (self.source_concept_map.where((F.col("domain_id") == domain) & F.col("invalid_reason").isNull())
                 .select("concept_code", "code_type", "source_concept_id"))
            std = self.standard_map(domain).select("concept_code", "code_type", "concept_id")
            parts.append(s.join(std, ["concept_code", "code_type"], "left").select(
                F.lit(domain).alias("domain"), "concept_code", "code_type", "source_concept_id", "concept_id"))
        return T.union_events(parts)

    # Staged events ---------------------------------------------------------------------
    def _with_units(self, events: DataFrame) -> DataFrame:
        if self.vocabulary_units:
            events = V.with_vocabulary_units(events, V.unit_concepts_from_vocabulary(self.src("concept")))
        return events if self.site_units is None else V.with_site_units(events, self.site_units)

    @cached_property
    def events_lab_result(self):
        events = C.events_lab_result(self.src("lab_result_cm"), self.ids_person, self.own_ids("ids_lab_result"),
                                     self.ids_visit, self.run_ts)
        return self._with_units(events)

    @cached_property
    def events_lab(self) -> list[DataFrame]:
        """Lab results and their ordered procedures, staged together unless ids are minted in place."""
        ids = [self.own_ids(name) for name in ("ids_lab_result", "ids_lab_procedure")]
        if not all(isinstance(x, DataFrame) for x in ids):
            return [self.events_lab_result, self.events_lab_procedure]
        events = C.events_lab(self.src("lab_result_cm"), self.ids_person, *ids, self.ids_visit, self.run_ts)
        return [self._with_units(events)]

    @cached_property
    def events_lab_procedure(self):
        return C.events_lab_procedure(self.src("lab_result_cm"), self.ids_person, self.own_ids("ids_lab_procedure"),
                                      self.ids_visit, self.run_ts)

    @cached_property
    def events_procedure(self):
        return C.events_procedure(self.src("procedure_records"), self.ids_person, self.own_ids("ids_procedures"),
                                  self.ids_visit, self.ids_provider, self.run_ts)

    @cached_property
    def events_diagnosis(self):
        return C.events_diagnosis(self.src("diagnosis"), self.ids_person, self.own_ids("ids_diagnosis"), self.ids_visit,
                                  self.ids_provider, self.run_ts)

    @cached_property
    def events_vital(self):
        return C.events_vital(self.src("vital"), self.ids_person, self.own_ids("ids_vital"), self.ids_visit, self.run_ts)

    @cached_property
    def events_death_cause(self):
        death = self.src("death") if self.has("death") else None
        return C.events_death_cause(self.src("death_cause"), self.ids_person, self.own_ids("ids_death_cause"),
                                    self.run_ts, death)

    @cached_property
    def events_condition(self):
        return C.events_condition(self.src("condition"), self.ids_person, self.own_ids("ids_condition"),
                                  self.ids_visit, self.run_ts)

    @cached_property
    def events_obs_clin(self):
        return self._with_units(C.events_obs_clin(self.src("obs_clin"), self.ids_person, self.own_ids("ids_obs_clin"),
                                                  self.ids_visit, self.ids_provider, self.run_ts))

    @cached_property
    def events_obs_gen(self):
        return self._with_units(C.events_obs_gen(self.src("obs_gen"), self.ids_person, self.own_ids("ids_obs_gen"),
                                                 self.ids_visit, self.ids_provider, self.run_ts))

    def event_sources(self) -> tuple[str, ...]:
        return C.EVENT_SOURCES + tuple(s for s in OPTIONAL_EVENT_SOURCES if self.has(s))

    @cached_property
    def all_events(self) -> DataFrame:
        """Every staged common event, from all sources present in this delivery."""
        if "common_events" in self.stored:
            return self.stored["common_events"]
        others = [getattr(self, f"events_{s}") for s in self.event_sources() if s not in ("lab_result", "lab_procedure")]
        return T.union_events(self.events_lab + others)

    def _events_with_codes(self, routing: DataFrame) -> DataFrame:
        """Every staged event whose code ``routing`` may hold.

        Rows with other codes go before patients, visits and providers are looked up. Their ids
        still count for those of the rest, so crosswalks come from the whole tables.
        """
        codes = routing.select("concept_code", "code_type").distinct()
        sources = {name: T.with_routed_codes(self.src(name), T.CODE_COLUMNS[name], codes)
                   for name in T.CODE_COLUMNS if self.has(name)}
        names = [n for n in self.delivered_crosswalks() if n not in self.stored]
        return Conversion(self.spark, ChainMap(sources, self.sources), self.run_ts, self.partners,
                          {**self.stored, **{n: self.crosswalk(n) for n in names}}, self.vocabulary_units,
                          site_units=self.site_units).all_events

    def _routed(self, routing: DataFrame) -> DataFrame:
        # Only a stored map has a known size, by which Spark can tell that it is small enough to be sent to every task.
        early = "routing_map" in self.stored and "common_events" not in self.stored and not self.mint_in_place
        return T.route_events(self._events_with_codes(routing) if early else self.all_events, routing)

    @cached_property
    def routed_events(self) -> DataFrame:
        if "routed_events" in self.stored:
            return self.stored["routed_events"]
        return self._routed(self.routing_map)

    # Target tables ---------------------------------------------------------------------
    def routed_table(self, name: str) -> DataFrame:
        if "routed_events" in self.stored:
            return T.ROUTERS[name](self.routed_events)
        return T.ROUTERS[name](self._routed(self.routing_map.where(F.col("domain") == T.DOMAINS[name])))

    @cached_property
    def person(self):
        return E.person(self.src("demographic"), self.ids_person, self.run_ts)

    @cached_property
    def provider(self):
        return E.provider(self.src("provider"), self.ids_provider, self.specialty_standard_map,
                          self.specialty_source_map, self.run_ts)

    @cached_property
    def address_locations(self):
        return self._stored_or("address_locations", lambda: E.address_locations(
            self.src("lds_address_history"), self.partners))

    @cached_property
    def location(self):
        return E.location(self.ids_location, self.address_locations, self.run_ts)

    @cached_property
    def care_site(self):
        return E.care_site(self.src("encounter"), self.ids_care_site, self.ids_location, self.run_ts)

    @cached_property
    def visit_occurrence(self):
        return E.visit_occurrence(self.src("encounter"), self.ids_person, self.ids_visit, self.ids_provider,
                                  self.ids_care_site, self.run_ts)

    @cached_property
    def specimen(self):
        return E.specimen(self.src("lab_result_cm"), self.ids_person, self.ids_specimen, self.run_ts)

    @cached_property
    def drug_exposure_from_prescribing(self):
        return D.drug_from_prescribing(self.src("prescribing"), self.ids_person, self.own_ids("ids_prescribing"),
                                       self.ids_visit, self.ids_provider, self._drug_source,
                                       self.standard_map("Drug"), self.run_ts)

    @cached_property
    def _drug_source(self):
        return self.source_concept_map.where(F.col("domain_id") == "Drug")

    @cached_property
    def drug_exposure(self):
        """Drug exposures of every drug source present in this delivery."""
        parts = [self.drug_exposure_from_prescribing]
        std = self.standard_map("Drug")
        if self.has("med_admin"):
            ids = self.own_ids("ids_med_admin")
            parts.append(D.drug_from_med_admin(self.src("med_admin"), self.ids_person, ids, self.ids_visit,
                                               self.ids_provider, self._drug_source, std, self.run_ts))
        if self.has("dispensing"):
            ids = self.own_ids("ids_dispensing")
            parts.append(D.drug_from_dispensing(self.src("dispensing"), self.ids_person, ids,
                                                self._drug_source, std, self.run_ts))
        if self.has("immunization"):
            ids = self.own_ids("ids_immunization")
            parts.append(D.drug_from_immunization(self.src("immunization"), self.ids_person, ids, self.ids_visit,
                                                  self.ids_provider, self._drug_source, std, self.run_ts))
        return T.union_events(parts)

    @cached_property
    def observation_period(self):
        return E.observation_period(self.src("enrollment"), self.ids_person, self.crosswalk("ids_enrollment"),
                                    self.run_ts)

    @cached_property
    def death(self):
        return E.death(self.src("death"), self.src("death_cause"), self.ids_person,
                       self.standard_source("Condition"), self.condition_standard_map, self.run_ts)

    @cached_property
    def cdm_source(self):
        return E.cdm_source(self.src("harvest"), self.src("vocabulary"), self.run_ts)

    def standard_source(self, domain: str) -> DataFrame:
        return self.source_concept_map.where(F.col("domain_id") == domain)

    def delivered_targets(self) -> tuple[str, ...]:
        """Target tables this delivery fills: the common ones and the optional ones whose sources are present."""
        return TARGET_TABLES + tuple(n for n, tables in OPTIONAL_TARGETS.items()
                                     if all(self.has(t) for t in tables))

    def delivered_supplementary(self) -> tuple[str, ...]:
        return SUPPLEMENTARY + tuple(n for n, (table, _) in OPTIONAL_SUPPLEMENTARY.items() if self.has(table))

    # Supplementary tables --------------------------------------------------------------
    def supplementary(self, name: str) -> DataFrame:
        ts = self.run_ts
        builders = {
            "demographic_supplementary": lambda: X.demographic_supplementary(self.src("demographic"),
                                                                             self.ids_person, ts),
            "encounter_supplementary": lambda: X.encounter_supplementary(self.src("encounter"), self.ids_person,
                                                                         self.ids_visit, ts),
            "diagnosis_supplementary": lambda: X.diagnosis_supplementary(self.src("diagnosis"), self.ids_person,
                                                                         self.own_ids("ids_diagnosis"), ts),
            "procedures_supplementary": lambda: X.procedures_supplementary(self.src("procedure_records"),
                                                                           self.ids_person, self.own_ids("ids_procedures"), ts),
            "lab_result_cm_supplementary": lambda: X.lab_result_cm_supplementary(
                self.src("lab_result_cm"), self.ids_person, self.own_ids("ids_lab_result"), ts),
            "prescribing_supplementary": lambda: X.prescribing_supplementary(
                self.src("prescribing"), self.ids_person, self.own_ids("ids_prescribing"), ts),
            "death_cause_supplementary": lambda: X.death_cause_supplementary(
                self.src("death_cause"), self.ids_person, self.own_ids("ids_death_cause"), ts),
            "provider_supplementary": lambda: X.provider_supplementary(self.src("provider"), self.ids_provider, ts),
            "vital_supplementary": lambda: X.vital_supplementary(self.src("vital"), self.ids_person,
                                                                 self.ids_vital, ts),
            "lds_address_history_supplementary": lambda: X.lds_address_history_supplementary(
                self.src("lds_address_history"), self.ids_person, self.ids_address, self.address_locations, ts),
        }
        if name in OPTIONAL_SUPPLEMENTARY:
            table, own = OPTIONAL_SUPPLEMENTARY[name]
            build = getattr(X, name)
            if own is None:
                return build(self.src(table), self.ids_person, ts)
            return build(self.src(table), self.ids_person, self.own_ids(own), ts)
        return builders[name]()

    def target(self, name: str) -> DataFrame:
        """Any published table by name: target, supplementary or always-empty."""
        if name in T.ROUTERS:
            return self.routed_table(name)
        if name in SUPPLEMENTARY or name in OPTIONAL_SUPPLEMENTARY:
            return self.supplementary(name)
        if name in EMPTY_TABLES:
            return empty_table(self.spark, name)
        return getattr(self, name)
