"""Behaviour of the attribution, as plain configuration."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

# Products whose usage lines are shared account cost and always go to base (rule R2).
BASE_PRODUCTS = (
    "awskms",
    "AmazonCloudWatch",
    "AWSSecretsManager",
    "AmazonECR",
    "AWSLambda",
    "AmazonApiGateway",
    "AWSSupportBusiness",
    "AWSQueueService",
    "AmazonSNS",
    "AmazonDynamoDB",
)

# Name tag prefix that marks a machine launched by the elastic node provisioner.
ELASTIC_NODE_PREFIX = "karpenter.sh/provisioner-name/"

# Usage-type markers that make a compute line a machine hour.
MACHINE_MARKERS = ("BoxUsage:",)

DEFAULT_AS_OF = datetime(2025, 2, 4, 10, 0, tzinfo=timezone.utc)


@dataclass(frozen=True)
class AttributionConfig:
    """Parameters of one attribution run.

    ``as_of`` stands in for "now": it ends jobs that never finished and decides which log
    windows have expired. ``padding_hours`` widens each billed hour before log searches.
    """

    as_of: datetime = DEFAULT_AS_OF
    base_products: tuple[str, ...] = BASE_PRODUCTS
    elastic_node_prefix: str = ELASTIC_NODE_PREFIX
    machine_markers: tuple[str, ...] = MACHINE_MARKERS
    cache_bucket: str = "ci-cache-store"
    cache_usage_type: str = "TimedStorage-ByteHrs"
    cluster_log_group: str = "/aws/eks/ci-cluster/cluster"
    audit_stream_prefix: str = "kube-apiserver-audit"
    transfer_usage_marker: str = "DataTransfer-Regional-Bytes"
    nat_base_key: str = "NAT traffic"
    padding_hours: int = 1
    # Variants of the reference behaviour, off by default.
    volume_hour: str = "first"  # "first" or "nearest" machine hour for volume lines
    runner_policy: str = "prefix"  # "prefix" drops all runners after an unresolved one; "skip" drops it alone
    # Use saved log lookups (misses included) instead of searching the logs again.
    use_lookup_cache: bool = False
    extra: dict = field(default_factory=dict)

    def as_of_micros(self) -> int:
        ts = self.as_of if self.as_of.tzinfo else self.as_of.replace(tzinfo=timezone.utc)
        return int(ts.timestamp() * 1_000_000)
