"""Configuration of the sources whose landed CSV files are ingested."""

import json
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from pawledger.sources.dialects import COLUMN_MAPS

try:
    import yaml
except ImportError:
    yaml = None


@dataclass(frozen=True)
class Source:
    """A source system and its landing folder, which is scanned recursively.

    ``name`` identifies the source's checkpoint, and labels its rows unless a ``source_system`` is
    given. Sources are disabled by default. Header names missing from ``column_map`` pass through unchanged.
    Set ``multiline`` if quoted values may contain line breaks; each such file is read by a single task.
    """

    name: str
    path: str
    enabled: bool = False
    column_map: Mapping[str, str] = field(default_factory=dict)
    multiline: bool = False
    source_system: str | None = None

    def __post_init__(self) -> None:
        if not self.name.isidentifier():
            raise ValueError(
                f"A source name is made of letters, digits and underscores: {self.name!r}"
            )
        if not isinstance(self.enabled, bool):
            raise ValueError(
                f"The enabled flag of {self.name} must be true or false: {self.enabled!r}"
            )

    @property
    def label(self) -> str:
        """The ``source_system`` value assigned to this source's rows."""
        return self.source_system or self.name


def parse_sources(config: Mapping[str, Mapping[str, Any]]) -> list[Source]:
    """Parse sources from a ``{name: settings}`` mapping. Known source systems default to their built-in column map.

    ``schema_location`` is accepted but ignored, since each file's schema comes from its own header.
    """
    sources = []
    for name, settings in config.items():
        try:
            settings = {"column_map": COLUMN_MAPS.get(name, {}), **settings}
            settings.pop("schema_location", None)
            sources.append(Source(name, **settings))
        except TypeError as error:
            raise ValueError(f"Source {name} is configured wrongly: {error}") from error
    return sources


def read_sources(config_file: str | Path) -> list[Source]:
    """Read the sources listed under ``sources`` in a JSON or YAML file."""
    path = Path(config_file)
    if path.suffix != ".json" and yaml is None:
        raise ValueError(f"Reading {path} needs PyYAML; install it or use a .json file")
    parse = json.loads if path.suffix == ".json" else yaml.safe_load
    config = parse(path.read_text(encoding="utf-8"))
    if not isinstance(config, dict) or not isinstance(config.get("sources"), dict):
        raise ValueError(f"{path} has no section named sources")
    return parse_sources(config["sources"])


def get_enabled_sources(sources: Iterable[Source]) -> list[Source]:
    """Return the enabled sources. Raise if there are none, so that a misconfigured load does not silently succeed."""
    enabled = [source for source in sources if source.enabled]
    if not enabled:
        raise ValueError("No source is enabled")
    if duplicate_names := [
        name
        for name, count in Counter(source.name for source in enabled).items()
        if count > 1
    ]:
        raise ValueError(f"Sources are listed twice: {duplicate_names}")
    return enabled
