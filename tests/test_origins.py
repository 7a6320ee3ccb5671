"""Tests for the fingerprints behind the feature store's opt-in input change detection."""

import os
import subprocess
import sys
from functools import partial
from pathlib import Path
from types import ModuleType

import pytest
from pyspark.sql import functions as F

from cartcast.cli import main
from cartcast.sources.origins import describe_files, describe_function
from cartcast.sources.schemas import ORDER_LINES
from cartcast.sources.tables import read_table
from tests.compare import rows

OWN_CODE = """
import dataclasses, datetime, functools
from pyspark.sql import functions as F
from cartcast.operators.per_user import purchase_rhythms

SINCE, AISLES = datetime.date(2020, 1, 1), {"fruit", "bread", "tea"}

@functools.cache
def weight(steps):
    return 0.5 * weight(steps - 1) if steps else 1

@dataclasses.dataclass
class Decay:
    steps: int

    def __call__(self, shop):
        return [self.column(name) for name in ("a", "b")], purchase_rhythms(*shop[:2])

    def column(self, name):
        return F.transform(name, lambda own: own * weight(self.steps) + len(AISLES) + SINCE.day)

def unused():
    return "left"

decay = Decay(7)
extra = lambda shop: decay(shop)
"""


def described(source):
    namespace = {"__name__": __name__}
    exec(source, namespace)
    return describe_function(namespace["extra"])


def test_file_fingerprint_depends_on_name_size_and_mtime(spark, tmp_path):
    csv_path = tmp_path / "a.csv"
    changes = [
        lambda: csv_path.write_text("x\n1\n"),
        lambda: os.utime(csv_path, (1e9, 1e9)),
        lambda: (csv_path.write_text("x\n12\n"), os.utime(csv_path, (1e9, 1e9))),
        lambda: (tmp_path / "b.csv").write_text("x\n"),
    ]
    fingerprints = []
    for change in changes:
        change()
        fingerprints.append(describe_files(spark, str(tmp_path)))
    (tmp_path / "_SUCCESS").write_text("done")
    assert (
        len(set(fingerprints)) == 4
        and describe_files(spark, str(tmp_path)) == fingerprints[-1]
    )


def test_function_fingerprint_depends_on_code_and_captured_values():
    def scale_by(factor):
        return lambda value: value * factor

    functions = [
        scale_by(2),
        scale_by(3),
        lambda value: value + 2,
        partial(max, 1),
        partial(max, 2),
    ]
    assert len(set(map(describe_function, functions))) == 5
    assert describe_function(scale_by(2)) == describe_function(scale_by(2))
    assert describe_function(scale_by(object())) == describe_function(
        scale_by(object())
    )


@pytest.mark.parametrize(
    ("old", "new"),
    [("0.5", "0.6"), ("2020", "2021"), ("(7)", "(8)"), ('"b"', '"c"'), ("tea", "a")],
)
def test_fingerprint_changes_when_helper_or_constant_changes(old, new):
    assert described(OWN_CODE.replace(old, new)) != described(OWN_CODE)


def test_fingerprint_ignores_comments_and_unused_code():
    assert described(f"# A note.\n\n{OWN_CODE}".replace("left", "right")) == described(
        OWN_CODE
    )


def test_fingerprint_includes_helpers_accessed_as_module_attributes():
    helpers = ModuleType("helpers")

    def call_helper(tables):
        return helpers.limit()

    fingerprints = set()
    for helpers.limit in (lambda: 1, lambda: 2):
        fingerprints.add(describe_function(call_helper))
    assert len(fingerprints) == 2


def test_fingerprint_is_stable_across_processes():
    script = f"from {__name__} import OWN_CODE, described; print(described(OWN_CODE))"
    repo_root = Path(__file__).parents[1]
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=repo_root, text=True
    )
    assert stdout.strip() == described(OWN_CODE)
