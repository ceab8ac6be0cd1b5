"""Text templates used for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A text pattern that indicates a license.

    Braces in ``text`` mark key phrases, which a document must contain word for word. At least one is
    required. ``certainty`` is the score of a full match.
    """

    label: str
    text: str
    certainty: float = 1.0


# Names of the most common licenses. A document may mention a license without being released under it.
NAMES = (
    Template("mit", "{MIT License}", 0.5),
    Template("apache", "{Apache License}", 0.5),
    Template("gpl", "{General Public License}", 0.5),
)

# Standard notices, SPDX identifiers and the opening words of the published license texts.
NOTICES = (
    Template("mit", "Released under the {MIT License}"),
    Template("mit", "Licensed under the {MIT License}"),
    Template("mit", "{SPDX-License-Identifier: MIT}"),
    Template(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software {without restriction}',
    ),
    Template("apache", "Licensed under the {Apache License}, Version 2.0"),
    Template("apache", "{SPDX-License-Identifier: Apache}-2.0"),
    Template("gpl", "licensed under the {GNU General Public License}, version"),
    Template("gpl", "{SPDX-License-Identifier: GPL}"),
    Template(
        "gpl",
        "is free software: you can redistribute it and/or modify it under the terms of the "
        "{GNU General Public License} as published by the {Free Software Foundation}",
    ),
    Template("lgpl", "GNU {Lesser General Public License}", 0.8),
    Template("agpl", "GNU {Affero General Public License}", 0.8),
    Template("bsd", "{SPDX-License-Identifier: BSD}"),
    Template(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} "
        "provided that the following conditions are met",
    ),
    Template(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    Template("mpl", "subject to the terms of the {Mozilla Public License}, v. 2.0"),
    Template(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    Template("cc0", "{CC0 1.0} Universal"),
    Template("cc-by", "Licensed under {CC BY 4.0}"),
    Template("cc-by", "{Creative Commons Attribution 4.0} International License"),
    Template("cc-by-sa", "Licensed under {CC BY-SA} 4.0"),
    Template("cc-by-sa", "{Creative Commons Attribution-ShareAlike} 4.0 International"),
    Template("cc-by-nc", "Licensed under {CC BY-NC} 4.0"),
    Template(
        "cc-by-nc", "{Creative Commons Attribution-NonCommercial} 4.0 International"
    ),
    Template("all-rights-reserved", "{All rights reserved}", 0.8),
)

TEMPLATES = NAMES + NOTICES
