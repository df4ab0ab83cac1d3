"""Wording of common licenses: notices and the opening or key passages of their texts."""

from itertools import product

#: Terms of Creative Commons licenses, each with its spellings over the versions.
TERMS = {
    "nc": ("NonCommercial", "Non-Commercial"),
    "sa": ("ShareAlike", "Share Alike"),
    "nd": ("NoDerivatives", "NoDerivs", "No Derivative Works"),
}
VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _creative_commons() -> list[tuple[str, str]]:
    """Names of each license with each version.

    A name without its end would also be found in the names of licenses with more terms.
    """
    found = []
    for terms in ((), ("sa",), ("nc",), ("nd",), ("nc", "sa"), ("nc", "nd")):
        code = "-".join(("by", *terms))
        found += [(f"cc-{code}", f"CC {code} {version}") for version in VERSIONS]
        for spelling in product(*[TERMS[term] for term in terms]):
            name = "-".join(("Creative Commons Attribution", *spelling))
            found += [(f"cc-{code}", f"{name} {end}") for end in (*VERSIONS, "License")]
    return found


#: Identifiers in source files, without versions; those of Creative Commons licenses hold their names.
SPDX_NAMES = ("MIT", "Apache", "GPL", "LGPL", "AGPL", "BSD", "ISC", "MPL", "Unlicense", "CC0")

#: (label, text).  Published license wording; years, names and quotation marks are left out.
LICENSE_TEXTS = (
    ("mit", "Released under the MIT License."),
    ("mit", "This project is licensed under the MIT License - see the LICENSE file for details."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the Software), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions"),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
               "compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
            "(at your option) any later version."),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("agpl", "GNU Affero General Public License"),
    ("cc0", "CC0 1.0"),
    ("cc0", "Licensed under CC0"),
    ("cc0", "Creative Commons Zero"),
    ("cc0", "Creative Commons CC0"),
    *_creative_commons(),
    *[(name.lower(), f"SPDX-License-Identifier: {name}") for name in SPDX_NAMES],
)

#: Short phrases that name a license wherever their words stand together, with their labels.
LICENSE_PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))
