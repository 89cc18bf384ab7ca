"""Parse CPU and memory metrics from worker log lines such as ``node,311.40%,2.217GiB / 7.637GiB``.

A single regex parses the whole line, which is several times faster than one regex per field.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIB_PER_GIB = 1024

# Size of each memory unit in MiB.
_MIB_PER_UNIT = {
    "B": 2.0**-20,
    "KiB": 2.0**-10,
    "MiB": 1.0,
    "GiB": 2.0**10,
    "TiB": 2.0**20,
}

_PADDING_PATTERN = r"[ \t\r]*+"
_NUMBER_PATTERN = r"([0-9]++(?:\.[0-9]++)?)"
_CPU_LOAD_PATTERN = rf"{_PADDING_PATTERN}{_NUMBER_PATTERN}%{_PADDING_PATTERN}(?![^,])"
_MEMORY_PATTERN = rf"{_PADDING_PATTERN}{_NUMBER_PATTERN}({'|'.join(_MIB_PER_UNIT)}){_PADDING_PATTERN}(?![^,/])"

_SAMPLE_PATTERN = rf"\A[^,]++,(?:{_CPU_LOAD_PATTERN}|[^,]*+,{_MEMORY_PATTERN})"
_LINE_PATTERN = rf"(?s)\A[^,]*+,?(?:{_CPU_LOAD_PATTERN}|[^,]*+),?(?:{_MEMORY_PATTERN}|[^,/]*+)(?:/{_MEMORY_PATTERN})?.*+"


def is_sample(line: Column) -> Column:
    """Return whether the line has a node name and a parseable CPU load or memory usage."""
    return line.rlike(_SAMPLE_PATTERN)


def extract_metric_fields(line: Column) -> Column:
    """Return an array of CPU load, memory usage and unit, and memory limit and unit; unparseable fields are empty."""
    return F.split(F.regexp_replace(line, _LINE_PATTERN, "$1,$2,$3,$4,$5"), ",")


def readings(fields: Column) -> dict[str, Column]:
    """Parse ``cpu_pct``, ``mem_mib`` and ``limit_mib`` from :func:`extract_metric_fields`; null if unparseable."""
    unit_sizes = F.map_from_arrays(
        F.lit(list(_MIB_PER_UNIT)), F.lit(list(_MIB_PER_UNIT.values()))
    )
    cpu_load, usage, usage_unit, limit, limit_unit = (
        fields[index] for index in range(5)
    )

    def parse_double(field: Column) -> Column:
        return F.when(field != "", field.cast("double"))

    return {
        "cpu_pct": parse_double(cpu_load),
        "mem_mib": parse_double(usage) * F.try_element_at(unit_sizes, usage_unit),
        "limit_mib": parse_double(limit) * F.try_element_at(unit_sizes, limit_unit),
    }
