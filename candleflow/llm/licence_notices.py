"""Notice templates used to detect common licences."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenceTemplate:
    """A licence notice. Key phrases in braces are required; other words only affect the score."""

    label: str
    text: str


# Short notices that name a licence explicitly.
SHORT_NOTICES = (
    LicenceTemplate("mit", "{under the MIT License}"),
    LicenceTemplate("apache-2", "{Apache License, Version 2}"),
    LicenceTemplate("cc-by-nc", "{CC BY-NC}"),
)

# Opening lines of standard licence headers, and other common ways to refer to a licence.
OTHER_NOTICES = (
    LicenceTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), {to deal in the Software "
        "without restriction}",
    ),
    LicenceTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are "
        "permitted} provided that the following conditions are met",
    ),
    LicenceTemplate(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose {with "
        "or without fee} is hereby granted",
    ),
    LicenceTemplate(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    *(
        LicenceTemplate(
            label,
            text.format(name="{" + name + "}", version="{version " + version + "}"),
        )
        for label, name, version in (
            ("gpl-2", "GNU General Public License", "2"),
            ("gpl-3", "GNU General Public License", "3"),
            ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
            ("lgpl-3", "GNU Lesser General Public License", "3"),
            ("agpl-3", "GNU Affero General Public License", "3"),
        )
        for text in (
            "under the {name}, {version}",
            "under the terms of the {name} as published by the Free Software Foundation, either "
            "{version} of the License",
        )
    ),
    LicenceTemplate(
        "mpl-2", "subject to the terms of the {Mozilla Public License}, v. {2.0}"
    ),
    LicenceTemplate("cc0", "{CC0 1.0} Universal"),
    LicenceTemplate("cc-by", "{CC BY 4.0}"),
    LicenceTemplate(
        "cc-by", "{Creative Commons Attribution 4.0} International License"
    ),
    LicenceTemplate("cc-by-sa", "{CC BY-SA}"),
    LicenceTemplate("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    LicenceTemplate("cc-by-nd", "{CC BY-ND}"),
    LicenceTemplate("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    LicenceTemplate("mit", "{SPDX-License-Identifier: MIT}"),
    LicenceTemplate("apache-2", "{SPDX-License-Identifier: Apache-2.0}"),
    LicenceTemplate("gpl-2", "{SPDX-License-Identifier: GPL-2.0}"),
    LicenceTemplate("gpl-3", "{SPDX-License-Identifier: GPL-3.0}"),
    LicenceTemplate("all-rights-reserved", "{All rights reserved}"),
)

NOTICES = SHORT_NOTICES + OTHER_NOTICES
