"""One configuration object per use case instead of one copy of the loop each."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class codes of the multiclass flow records, in alphabetical order of the class names.
ATTACK_CLASSES = (
    "Analysis",
    "Backdoor",
    "DoS",
    "Exploits",
    "Fuzzers",
    "Generic",
    "Normal",
    "Reconnaissance",
    "Shellcode",
    "Worms",
)


@dataclass(frozen=True)
class UseCase:
    name: str
    binary: bool
    candidates: tuple[str, ...]
    gate: float | None
    topic: str | None = None

    @property
    def classes(self) -> tuple[int, ...]:
        return (0, 1) if self.binary else tuple(range(len(ATTACK_CLASSES)))

    def is_labelled(self, c: Column | str = "outcome") -> Column:
        """Whether a store outcome is a confirmed label (2 or null means unlabelled)."""
        x = F.col(c) if isinstance(c, str) else c
        return x.isin(0, 1) if self.binary else x.isNotNull()


USE_CASES: dict[str, UseCase] = {
    "intrusion": UseCase("intrusion", True, ("lrc", "rfc", "dtc"), None, "intrusion-raw"),
    "malware": UseCase("malware", True, ("lrc", "rfc", "dtc", "svc", "gbc", "gnb", "ann"), None),
    "phishing": UseCase("phishing", True, ("lrc", "rfc", "dtc", "svc", "gbc", "gnb", "ann"), 0.85, "phishing-raw"),
    "multiclass": UseCase("multiclass", False, ("rfc", "dtc", "knn", "sgd"), 0.85, "multiclass-raw"),
}

# The detector use case: its gate is on mAP50 instead of accuracy.
IMAGE_USE_CASE = "image"
IMAGE_GATE = 0.15
TABULAR = tuple(USE_CASES)
ALL_USE_CASES = TABULAR + (IMAGE_USE_CASE,)
TOPIC_USE_CASE = {uc.topic: uc.name for uc in USE_CASES.values() if uc.topic}


def labelled_condition(use_case: Column | str = "use_case", outcome: Column | str = "outcome") -> Column:
    """Row-wise label test across use cases: 0/1 for binary ones, non-null for multiclass."""
    u = F.col(use_case) if isinstance(use_case, str) else use_case
    o = F.col(outcome) if isinstance(outcome, str) else outcome
    return F.when(u == "multiclass", o.isNotNull()).otherwise(o.isin(0, 1))


def use_case_frame(spark, names=TABULAR):
    """A small frame of configured use-case names, for left joins of per-use-case counts."""
    return spark.createDataFrame([(n,) for n in names], "use_case string")
