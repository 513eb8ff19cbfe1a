"""Fixed schemas, readers of the landed exports, and current-version selection."""

from tallyspark.sources.tables import Sources

__all__ = ["Sources"]
