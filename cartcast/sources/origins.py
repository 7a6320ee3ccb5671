"""Fingerprints of the files and code that a result was built from, used to detect changes."""

import datetime
import hashlib
import re
import sys
from collections.abc import Callable, Iterator
from contextlib import suppress
from enum import Enum
from functools import partial
from numbers import Number
from pathlib import PurePath
from types import CodeType, FunctionType, MethodType, ModuleType

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

_TIME_TYPES = (datetime.date, datetime.time, datetime.timedelta)
_SCALAR_TYPES = (str, bytes, Number, type(None), range, Enum, PurePath, *_TIME_TYPES)

_LIBRARY_PACKAGES = sys.stdlib_module_names | {"py4j", "pyspark"}
_SITE_PACKAGES_PATTERN = re.compile("(site|dist)-packages")


def describe_files(spark: SparkSession, path: str) -> str:
    """Fingerprint a table's files by count, path, size and mtime, without opening them."""
    files = spark.read.format("binaryFile").load(path)
    file_hash = xxhash64("path", "length", "modificationTime").cast("decimal(38)")
    count, size, checksum = files.agg(
        F.count("*"), F.sum("length"), F.sum(file_hash)
    ).first()
    return f"{count} files of {size or 0} bytes with stamp {checksum or 0}"


def _qualified_name(value: object) -> str:
    return getattr(value, "__qualname__", type(value).__qualname__)


def _top_level_package(module: str | None) -> str:
    return (module or "").partition(".")[0]


def _referenced_names(code: CodeType) -> set[str]:
    nested_names = (
        _referenced_names(const)
        for const in code.co_consts
        if isinstance(const, CodeType)
    )
    return set(code.co_names).union(*nested_names)


def _closure_values(function: FunctionType) -> Iterator[object]:
    for cell in function.__closure__ or ():
        # A cell is empty if the enclosing function has not assigned its variable yet.
        with suppress(ValueError):
            yield cell.cell_contents


class _Fingerprinter:
    """Converts values to a canonical form independent of memory addresses and source locations."""

    def __init__(self, root_module: str | None):
        self._own_package = _top_level_package(root_module)
        self._met: dict[int, int] = {}

    def of(self, value: object) -> object:
        if isinstance(value, _SCALAR_TYPES):
            return value
        match value:
            case CodeType():
                return value.co_code, value.co_names, self.of(value.co_consts)
            case dict():
                return self.of(list(value.items()))
            case list() | tuple():
                return [self.of(item) for item in value]
            case set() | frozenset():
                return sorted(map(repr, self.of(list(value))))
            case np.ndarray():
                return self.of(value.tolist())
            case re.Pattern():
                return value.pattern, value.flags
            case partial():
                return self.of([value.func, value.args, value.keywords])
            case MethodType():
                return self.of([value.__func__, value.__self__])
            case property():
                return self.of(value.fget)
            case ModuleType():
                return value.__name__
        if not self._is_own(getattr(value, "__module__", "builtins")):
            return _qualified_name(value)
        if id(value) in self._met:
            return self._met[id(value)]
        self._met[id(value)] = len(self._met)
        return _qualified_name(value), self.of(self._parts(value))

    def _is_own(self, module: str | None) -> bool:
        module_file = getattr(sys.modules.get(module), "__file__", None) or ""
        is_third_party = _top_level_package(
            module
        ) != self._own_package and _SITE_PACKAGES_PATTERN.search(module_file)
        return not (is_third_party or _top_level_package(module) in _LIBRARY_PACKAGES)

    def _parts(self, value: object) -> list:
        if isinstance(value, FunctionType):
            names = sorted(_referenced_names(value.__code__))
            dependencies = [value.__globals__.get(name) for name in names] + [
                *_closure_values(value)
            ]
            modules = [dep for dep in dependencies if isinstance(dep, ModuleType)]
            namespaces = [
                vars(module) for module in modules if self._is_own(module.__name__)
            ]
            dependencies += [
                namespace.get(name) for namespace in namespaces for name in names
            ]
            return [
                value.__code__,
                value.__defaults__,
                value.__kwdefaults__,
                dependencies,
            ]
        members = {**getattr(value, "__dict__", {}), "__firstlineno__": None}
        return [value.__bases__ if isinstance(value, type) else type(value), members]


def describe_function(function: Callable) -> str:
    """Return a callable's name and a digest of its code and bound values.

    Referenced first-party functions, classes and objects are fingerprinted recursively. DataFrames
    and objects from other installed packages contribute only their names.
    """
    unwrapped = function
    while isinstance(unwrapped, partial):
        unwrapped = unwrapped.func
    canonical_form = _Fingerprinter(getattr(unwrapped, "__module__", None)).of(function)
    return f"{_qualified_name(unwrapped)} {hashlib.sha256(repr(canonical_form).encode()).hexdigest()[:16]}"
