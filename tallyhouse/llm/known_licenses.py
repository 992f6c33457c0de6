"""Reference license texts, as rows of `license_id` (the SPDX identifier), `family`, and `text` or `digest`."""

import json
from importlib.resources import files
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    create_map,
    explode,
    from_json,
    lit,
    regexp_replace,
    try_element_at,
)

from tallyhouse.functions.expressions import named_columns
from tallyhouse.sources.filesystem import escape_glob

FAMILIES = [
    "public_domain",
    "permissive",
    "copyleft",
    "other",
    "non_commercial",
    "proprietary",
]
"""License families, ordered from least to most restrictive."""

ALL_RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"

GENERIC_BSD_ID = "LicenseRef-BSD"
"""A BSD license with any number of clauses. All variants share an opening, and a notice may not specify the variant."""

LICENSES_WITH_RIGHTS_RESERVED = ["BSD-2-Clause", "BSD-3-Clause", GENERIC_BSD_ID]
"""Licenses whose standard header includes "All rights reserved"."""

# Maps each SPDX identifier to its license family, followed by any aliases used in notices.
LICENSES = {
    "CC0-1.0": ("public_domain", "CC0", "CC0 1.0 Universal"),
    "Unlicense": ("public_domain",),
    "MIT": ("permissive",),
    "ISC": ("permissive",),
    "BSD-2-Clause": ("permissive", "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("permissive", "3-Clause BSD", "New BSD"),
    GENERIC_BSD_ID: ("permissive", "BSD", "BSD-style"),
    "Apache-2.0": ("permissive", "Apache License 2.0"),
    "CC-BY-4.0": ("permissive", "Creative Commons Attribution 4.0 International"),
    "MPL-1.1": ("copyleft", "Mozilla Public License 1.1"),
    "MPL-2.0": ("copyleft", "Mozilla Public License 2.0"),
    "GFDL-1.2": ("copyleft", "GNU Free Documentation License 1.2"),
    "GFDL-1.3": ("copyleft", "GNU Free Documentation License 1.3"),
    "LGPL-2.0": ("copyleft", "GNU Library General Public License 2"),
    "LGPL-2.1": ("copyleft", "GNU Lesser General Public License 2.1"),
    "LGPL-3.0": ("copyleft", "LGPLv3", "GNU Lesser General Public License 3"),
    "GPL-2.0": ("copyleft", "GPLv2", "GNU General Public License 2"),
    "GPL-3.0": ("copyleft", "GPLv3", "GNU General Public License 3"),
    "AGPL-3.0": ("copyleft", "AGPLv3", "GNU Affero General Public License 3"),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "CC-BY-NC-4.0": (
        "non_commercial",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "CC-BY-NC-SA-4.0": (
        "non_commercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    ),
    ALL_RIGHTS_RESERVED_ID: ("proprietary",),
}

# Canonical digests of the long licenses, both as published and without the appendix where there is one.
WHOLE_TEXT_DIGESTS = [
    ("Apache-2.0", "45932509c4efb0a0d123e788b6190fb88cd4f828cd0f04d11e70243e8ada3166"),
    ("Apache-2.0", "65cdf8cb425cd3033bc094dadcd7de0eebdbc1228b49289580c6bfc0411e0f75"),
    ("CC0-1.0", "4e7330a3352cd0ed77637b32e568d81fd8871dc76cd17988bcca5907c09f8308"),
    ("GFDL-1.2", "94ec3e8d5b2194a3be5beffce5da2e70fbae8dd9d2ceaf361ec3e13ea5b313b4"),
    ("GFDL-1.3", "b5264a517603210d264168d8e982b8f81f829ed39d5207ef42d26c2feb419ff3"),
    ("GPL-2.0", "52f5713b61344b257b4ac09849c08703fdc6a9ff151656c9db71e63e531fb38d"),
    ("GPL-2.0", "02ba2c2f254aaf713c1199285f3b7992314905e7d9e51c0cebe2d60fabf60926"),
    ("GPL-3.0", "8118eabf8b4e1ba9ffc5a9403f8262d8dc0a71622d439fdfbb7575616638eaaf"),
    ("GPL-3.0", "8bbb184fe38cae9e226ec7c24b841f152ef471e21384cac495137940ab141723"),
    ("LGPL-2.0", "66c622baf35131237e350c8056cef4dd7e325bfc7065d01ae459132d3e891912"),
    ("LGPL-2.0", "3a01433785db2b54def189b2ff31d0814cd0e468732f54a8452e0524a4c93f0f"),
    ("LGPL-2.1", "92ee6f1e83b1f5e844eb9ec59e4b99ab890cb84fd27f606583aae1eca1eafb30"),
    ("LGPL-2.1", "a864aa225282ed7206f31f61cb6e89df47d564b4253fc697589711e63c1d2e65"),
    ("LGPL-3.0", "c5827aee274a62149a79a22556f6bc4ef548bb510b8012aa1af0367cf43ab513"),
    ("MPL-1.1", "2504e4865555e4f188d6723cafbcd5ec84b931ad7ad2e2f3bb5e14f72cf1b9d3"),
    ("MPL-2.0", "7c2bcb9551487f1527a6215d4993c6687e45d6b5c5326bb863acd008a5ab4936"),
]

# One-line notices are the Cartesian product of these lists, with the license name substituted for `%s`.
NOTICE_PARTS = (
    ["", "This work is", "This file is", "This project is", "This software is"],
    ["licensed under", "released under", "distributed under"],
    ["", "a", "the", "the terms of the"],
    ["%s", "%s License"],
)

HEADINGS = ("", "{0} License", "The {0} License", "The {0} License ({0})")
_RIGHTS_RESERVED_NOTICE = "All rights reserved."


def common_licenses(spark: SparkSession) -> DataFrame:
    """Return a few thousand reference texts: full licenses, their standard headers, SPDX tags and one-line notices."""
    names = [
        (license_id, name)
        for license_id, (_, *aliases) in LICENSES.items()
        for name in (license_id, *aliases)
    ]
    templates = [" ".join(parts) for parts in product(*NOTICE_PARTS)]
    notices = _table(spark, names).withColumn(
        "form", explode(_typed_literal(templates, "array<string>"))
    )
    notices = notices.select("license_id", *named_columns(text="printf(form, text)"))
    digests = _table(spark, WHOLE_TEXT_DIGESTS).withColumnRenamed("text", "digest")
    license_texts = notices.unionByName(_table(spark, _full_license_texts()))
    return _with_family(license_texts.unionByName(digests, allowMissingColumns=True))


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Read reference texts from a directory of `<license_id>.txt` files, such as the SPDX license list."""
    texts = spark.read.text(
        escape_glob(directory), wholetext=True, pathGlobFilter="*.txt"
    )
    license_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return _with_family(
        texts.select(*named_columns(license_id=license_id, text="value"))
    )


def _full_license_texts() -> list[tuple[str, str]]:
    paths = files(__package__).joinpath("license_texts").iterdir()
    texts = {
        path.name.removesuffix(".txt"): path.read_text(encoding="utf-8")
        for path in paths
    }
    variants = [
        (ALL_RIGHTS_RESERVED_ID, _RIGHTS_RESERVED_NOTICE),
        *((name, f"SPDX-License-Identifier: {name}") for name in LICENSES),
    ]
    variants += [
        (name, f"{heading.format(name)}\n{rights_notice}\n{text}")
        for name, text in texts.items()
        for heading in HEADINGS
        for rights_notice in ("", _RIGHTS_RESERVED_NOTICE)
    ]
    # A license embedded in a longer document is identified by its opening paragraph.
    openings = {name: text.partition("\n\n")[0] for name, text in texts.items()}
    return variants + [
        (GENERIC_BSD_ID if name.startswith("BSD-") else name, opening)
        for name, opening in openings.items()
    ]


def _typed_literal(value: list, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _table(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    """Build a (`license_id`, `text`) DataFrame. Unlike `createDataFrame`, this starts no Python workers."""
    pairs = spark.range(0, 1, 1, 1).select(
        explode(_typed_literal(rows, "array<array<string>>")).alias("pair")
    )
    return pairs.select(*named_columns(license_id="pair[0]", text="pair[1]"))


def _with_family(licenses: DataFrame) -> DataFrame:
    families = create_map(
        *(
            lit(value)
            for name, (family, *_) in LICENSES.items()
            for value in (name, family)
        )
    )
    family = coalesce(try_element_at(families, "license_id"), lit("other"))
    return licenses.withColumn("family", family)
