"""Configuration for the top-items job, built from objects or parsed from a nested mapping."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from pyspark.sql.types import StructType

from camtally.model import (
    CAMERA,
    DETECTED,
    DETECTION,
    EVENT_ORDER,
    ITEM,
    LOCATION,
    NAME,
    TOP_X,
)
from camtally.operators.joins import STRATEGIES
from camtally.operators.ranking import COUNT, RANK, RankingConfig
from camtally.operators.skew import SkewPolicy
from camtally.sources.files import Sink, Source, validate_choice
from camtally.sources.schemas import build_schemas

# Default column names and types for the job's two inputs and its output.
DEFAULT_SCHEMAS = {
    "detection_data": {
        LOCATION: "LongType",
        CAMERA: "LongType",
        DETECTION: "LongType",
        ITEM: "StringType",
        DETECTED: "LongType",
    },
    "location_data": {LOCATION: "LongType", NAME: "StringType"},
    "output": {NAME: "StringType", RANK: "IntegerType", ITEM: "StringType"},
}

DEFAULT_RANKING = RankingConfig(
    [LOCATION], ITEM, dedup_columns=[DETECTION], order_columns=EVENT_ORDER
)

# Maps "processing" keys to SkewPolicy fields. Setting any of them enables skew handling.
_SKEW_KEYS = {
    "sample_fraction": "sample_fraction",
    "skew_threshold": "threshold",
    "salt_factor": "salt_factor",
}


@dataclass(frozen=True)
class LookupConfig:
    """Settings for the lookup join that adds group names.

    Rows are deduplicated on `key`, keeping the last by `order_column`, or by file order if unset.
    """

    key: str = LOCATION
    name: str = NAME
    order_column: str | None = None
    strategy: str = "auto"

    def __post_init__(self):
        object.__setattr__(
            self,
            "strategy",
            validate_choice(self.strategy, STRATEGIES, "join strategy"),
        )


@dataclass(frozen=True)
class JobConfig:
    """Settings for one job run, validated on construction before any data is read."""

    detections: Source
    locations: Source
    output: Sink
    ranking: RankingConfig = DEFAULT_RANKING
    lookup: LookupConfig = LookupConfig()
    skew: SkewPolicy | None = None
    schemas: Mapping[str, StructType] = field(default_factory=dict)
    audit_path: str | None = None
    app_name: str | None = None
    spark_settings: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self):
        schemas = {**build_schemas(DEFAULT_SCHEMAS), **self.schemas}
        object.__setattr__(self, "schemas", schemas)
        ranking, lookup = self.ranking, self.lookup
        lookup_columns = filter(None, (lookup.key, lookup.name, lookup.order_column))
        result_columns = (*ranking.counted_columns, lookup.name, RANK, COUNT)
        _require_columns(
            ranking.input_columns,
            schemas["detection_data"].names,
            "the detection schema",
        )
        _require_columns(
            lookup_columns, schemas["location_data"].names, "the location schema"
        )
        _require_columns(
            [lookup.key], ranking.counted_columns, "the group and rank columns"
        )
        _require_columns(
            schemas["output"].names, result_columns, "the columns that the job produces"
        )

    def audit(self, name: str) -> Sink:
        """Return the sink for an audit output, located next to the main output by default."""
        audit_dir = self.audit_path or f"{self.output.path.rstrip('/')}_audit"
        return Sink(f"{audit_dir}/{name}", mode=self.output.mode)

    @classmethod
    def from_mapping(cls, settings: Mapping[str, Any]) -> JobConfig:
        """Build a config from the nested mapping described in the README.

        Unrecognized keys are ignored, including `count_column`, as rankings always count rows.
        """
        inputs = settings["inputs"]
        output = settings["output"]
        processing = settings.get("processing", {})
        schemas = build_schemas({**DEFAULT_SCHEMAS, **settings.get("schemas", {})})
        event_order = [
            name for name in EVENT_ORDER if name in schemas["detection_data"].names
        ]
        skew_options = {
            name: processing[key]
            for key, name in _SKEW_KEYS.items()
            if key in processing
        }
        return cls(
            detections=_parse_source(inputs["detection_data"]),
            locations=_parse_source(inputs["location_data"]),
            output=Sink(
                output["output_path"], **_select_keys(output, "format", "mode")
            ),
            ranking=RankingConfig(
                group_columns=processing.get("groupby_columns"),
                rank_column=processing.get("rank_column"),
                dedup_columns=processing.get("dedup_columns"),
                order_columns=processing.get("order_columns", event_order),
                top_x=processing.get("top_x", TOP_X),
            ),
            lookup=LookupConfig(**settings.get("lookup", {})),
            skew=SkewPolicy(**skew_options) if skew_options else None,
            schemas=schemas,
            audit_path=output.get("audit_path"),
            app_name=settings.get("app_name"),
            spark_settings=settings.get("spark_config", {}),
        )

    @classmethod
    def from_file(cls, path: str | Path) -> JobConfig:
        return cls.from_mapping(json.loads(Path(path).read_text(encoding="utf-8")))


def _parse_source(settings: Mapping[str, Any]) -> Source:
    return Source(settings["file_path"], **_select_keys(settings, "format", "options"))


def _select_keys(settings: Mapping[str, Any], *keys: str) -> dict[str, Any]:
    return {key: settings[key] for key in keys if key in settings}


def _require_columns(required, available, context: str) -> None:
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"{', '.join(missing)} not found in {context}")
