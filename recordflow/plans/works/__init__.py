"""Transform each source's landed records into its current works."""

from recordflow.plans.works.biomed import BIOMED
from recordflow.plans.works.feed import Feed
from recordflow.plans.works.registry import REGISTRY
from recordflow.plans.works.repository import REPOSITORY

FEEDS = (REGISTRY, BIOMED, REPOSITORY)

__all__ = ["BIOMED", "FEEDS", "REGISTRY", "REPOSITORY", "Feed"]
