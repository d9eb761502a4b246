"""Templates for common license notices. Braces mark the required key phrases."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice and its ``label``. Its key phrases must match word for word."""

    label: str
    wording: str


# Phrases that assign their label wherever they appear in a text.
BASE_PHRASES = (
    Template("cc-by", "{cc by}"),
    Template("gpl", "{general public license}"),
    Template("reserved", "{all rights reserved}"),
)

# Short statements, identifiers and standard notices of widely used public licenses.
NOTICES = (
    Template("agpl", "under the GNU {Affero General Public License}"),
    Template("agpl", "{SPDX-License-Identifier: AGPL}"),
    Template("apache-2.0", "Licensed under the {Apache License}, Version {2.0}"),
    Template("apache-2.0", "{apache.org/licenses/LICENSE-2.0}"),
    Template("apache-2.0", "{SPDX-License-Identifier: Apache-2.0}"),
    Template("bsd", "released under the {BSD} 3-Clause {License}"),
    Template("bsd", "{SPDX-License-Identifier: BSD}"),
    Template(
        "bsd",
        "{Redistribution and use} in source and binary forms, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    Template("cc-by", "licensed under a {Creative Commons Attribution} License"),
    Template("cc-by", "{creativecommons.org/licenses/by}"),
    Template("cc-by-nc", "{CC BY-NC}"),
    Template("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    Template("cc-by-nc-nd", "{CC BY-NC-ND}"),
    Template("cc-by-nc-sa", "{CC BY-NC-SA}"),
    Template("cc-by-nd", "{CC BY-ND}"),
    Template("cc-by-nd", "{Creative Commons Attribution-NoDerivatives}"),
    Template("cc-by-sa", "{CC BY-SA}"),
    Template("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    Template("cc0", "{CC0 1.0} Universal"),
    Template("gfdl", "under the terms of the {GNU Free Documentation License}"),
    Template("gpl-2.0", "under the {GNU General Public License}, {version 2}"),
    Template("gpl-2.0", "{SPDX-License-Identifier: GPL-2.0}"),
    Template(
        "gpl-2.0",
        "you can redistribute it and/or modify it under the terms of the {GNU General Public "
        "License} as published by the Free Software Foundation; either {version 2} of the License",
    ),
    Template("gpl-3.0", "under the {GNU General Public License}, {version 3}"),
    Template("gpl-3.0", "{SPDX-License-Identifier: GPL-3.0}"),
    Template(
        "gpl-3.0",
        "you can redistribute it and/or modify it under the terms of the {GNU General Public "
        "License} as published by the Free Software Foundation, either {version 3} of the License",
    ),
    Template(
        "isc",
        "{Permission to use}, copy, modify, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    Template("lgpl", "under the GNU {Lesser General Public License}"),
    Template("lgpl", "{SPDX-License-Identifier: LGPL}"),
    Template("mit", "under the {MIT License}"),
    Template("mit", "{SPDX-License-Identifier: MIT}"),
    Template(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "{without restriction}",
    ),
    Template(
        "mpl-2.0", "subject to the terms of the {Mozilla Public License}, v. {2.0}"
    ),
    Template("mpl-2.0", "{SPDX-License-Identifier: MPL-2.0}"),
    Template(
        "unlicense",
        "This is {free and unencumbered} software released into the {public domain}",
    ),
)
