"""Tests for source configuration, column mappings, and reading landed files. All malformed files are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pawledger.sources.config import (
    Source,
    get_enabled_sources,
    parse_sources,
    read_sources,
)
from pawledger.sources.dialects import COLUMN_MAPS
from tests.support import values


@pytest.mark.parametrize("source", COLUMN_MAPS)
def test_column_map_matches_feed_schema(data_dirs, source):
    feed_columns = pq.ParquetDataset(
        f"{data_dirs['realistic']}/{source}_export.parquet"
    ).schema.names
    assert feed_columns == [*COLUMN_MAPS[source], "file_path", "landed_at"]


class TestSourceConfig:
    def test_sources_are_disabled_by_default(self):
        config = {
            "hospital_b": {"path": "b", "enabled": True},
            "new": {"path": "n", "enabled": True},
        }
        config |= {
            "off": {"path": "o", "enabled": False},
            "unflagged": {"path": "u", "schema_location": "s"},
        }
        known_source, new_source = get_enabled_sources(parse_sources(config))
        assert (known_source.column_map, new_source.column_map) == (
            COLUMN_MAPS["hospital_b"],
            {},
        )

    @pytest.mark.parametrize(
        ("config", "complaint"),
        [
            ({"a": {"path": "a"}}, "No source is enabled"),
            ({"a": {"path": "a", "enabled": "false"}}, "must be true or false"),
            ({"a": {"path": "a", "enabeld": True}}, "configured wrongly"),
            (
                {"../a": {"path": "a", "enabled": True}},
                "letters, digits and underscores",
            ),
        ],
    )
    def test_invalid_config_raises_descriptive_error(self, config, complaint):
        with pytest.raises(ValueError, match=complaint):
            get_enabled_sources(parse_sources(config))

    def test_duplicate_source_names_are_rejected(self):
        with pytest.raises(ValueError, match="listed twice"):
            get_enabled_sources([Source("a", "one", True), Source("a", "two", True)])

    def test_config_file_requires_sources_section(self, tmp_path):
        (tmp_path / "sources.json").write_text(json.dumps({"a": {"path": "a"}}))
        with pytest.raises(ValueError, match="no section named sources"):
            read_sources(tmp_path / "sources.json")

    def test_example_config_enables_all_mapped_sources(self):
        pytest.importorskip("yaml")
        sources = read_sources(Path(__file__).parents[1] / "examples" / "sources.yaml")
        assert [source.name for source in get_enabled_sources(sources)] == list(
            COLUMN_MAPS
        )
