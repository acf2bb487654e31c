"""Identifiers, common names and standard notice text for each license family."""

from typing import NamedTuple

UNKNOWN = "unknown"

# Phrases that precede the license name in a notice.
GRANT_PHRASES = (
    "licensed under",
    "released under",
    "distributed under",
    "published under",
    "available under",
    "provided under",
    "under the terms of",
    "governed by",
    "covered by",
)
# Labels that precede an SPDX identifier or license name.
LABELS = ("SPDX-License-Identifier:", "License:")


class LicenseFamily(NamedTuple):
    """A family's unversioned SPDX identifiers, common names and license text excerpts."""

    identifiers: tuple[str, ...] = ()
    names: tuple[str, ...] = ()
    wording: tuple[str, ...] = ()


FAMILIES = {
    "MIT": LicenseFamily(
        ("MIT",),
        ("MIT License", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files",
        ),
    ),
    "Apache": LicenseFamily(
        ("Apache",),
        ("Apache License", "Apache 2.0", "Apache Software License"),
        ("www.apache.org/licenses/LICENSE-2.0",),
    ),
    "BSD": LicenseFamily(
        ("BSD",),
        ("BSD", "3-Clause BSD License", "2-Clause BSD License"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC",),
        ("ISC License",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted",
        ),
    ),
    "GPL": LicenseFamily(
        ("GPL",), ("GNU General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3")
    ),
    "LGPL": LicenseFamily(
        ("LGPL",),
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "LGPL",
        ),
    ),
    "AGPL": LicenseFamily(
        ("AGPL",), ("GNU Affero General Public License", "GNU AGPL", "AGPL")
    ),
    "GFDL": LicenseFamily(("GFDL",), ("GNU Free Documentation License", "GFDL")),
    "MPL": LicenseFamily(
        ("MPL",), ("Mozilla Public License", "MPL"), ("terms of the Mozilla Public",)
    ),
    "EPL": LicenseFamily(("EPL",), ("Eclipse Public License", "EPL")),
    "CC-BY": LicenseFamily(("CC-BY",), ("CC BY", "Creative Commons Attribution")),
    "CC-BY-SA": LicenseFamily(
        ("CC-BY-SA",), ("CC BY-SA", "Creative Commons Attribution-ShareAlike")
    ),
    "CC-BY-ND": LicenseFamily(
        ("CC-BY-ND",), ("CC BY-ND", "Creative Commons Attribution-NoDerivatives")
    ),
    "CC-BY-NC": LicenseFamily(
        ("CC-BY-NC", "CC-BY-NC-SA", "CC-BY-NC-ND"),
        (
            "CC BY-NC",
            "CC BY-NC-SA",
            "CC BY-NC-ND",
            "Creative Commons Attribution-NonCommercial",
        ),
    ),
    "public-domain": LicenseFamily(
        ("CC0", "Unlicense"),
        ("CC0", "Unlicense"),
        ("released into the public domain", "dedicated to the public domain"),
    ),
    "proprietary": LicenseFamily(
        wording=(
            "All rights reserved",
            "Proprietary and confidential",
            "No part of this publication may be reproduced",
        )
    ),
    UNKNOWN: LicenseFamily(wording=("licensed under", "SPDX-License-Identifier")),
}


def templates(family: LicenseFamily) -> list[str]:
    """Return the minimal notice templates for a license family."""
    name_notices = [
        f"{prefix} {name}"
        for prefix in (*GRANT_PHRASES, LABELS[1])
        for name in family.names
    ]
    spdx_notices = [
        f"{label} {identifier}" for label in LABELS for identifier in family.identifiers
    ]
    return [*name_notices, *spdx_notices, *family.wording]
