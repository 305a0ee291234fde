"""License notice templates and negative examples for the license classifier."""

from itertools import product

# Names and aliases for each license family.
LICENSE_NAMES = {
    "AGPL": [
        "GNU Affero General Public License",
        "GNU Affero General Public License, version 3",
        "AGPL-3.0",
        "AGPLv3",
    ],
    "Apache": ["Apache License", "Apache License, Version 2.0", "Apache-2.0"],
    "BSD": ["BSD License", "BSD 3-Clause License", "BSD-3-Clause", "BSD-2-Clause"],
    "CC-BY": [
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC": [
        "CC BY-NC 4.0",
        "CC BY-NC 3.0",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ],
    "CC-BY-NC-ND": [
        "CC BY-NC-ND 4.0",
        "CC BY-NC-ND 3.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ],
    "CC-BY-NC-SA": [
        "CC BY-NC-SA 4.0",
        "CC BY-NC-SA 3.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
    ],
    "CC-BY-ND": [
        "CC BY-ND 4.0",
        "CC BY-ND 3.0",
        "Creative Commons Attribution-NoDerivatives",
    ],
    "CC-BY-SA": [
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike",
    ],
    "GPL": [
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ],
    "LGPL": [
        "GNU Lesser General Public License",
        "GNU Lesser General Public License, version 3",
        "LGPL-2.1",
        "LGPL-3.0",
    ],
    "MIT": ["MIT License", "MIT"],
    "MPL": ["Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"],
    "public-domain": ["CC0 1.0", "CC0 1.0 Universal", "Unlicense"],
}

# Sentences that grant a named license.
GRANT_TEMPLATES = [
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "This work is licensed under the {}.",
    "This project is distributed under the {}.",
    "Distributed under the terms of the {}.",
    "Text is available under the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
]

# Sentences that mention a license without granting it.
MENTION_TEMPLATES = [
    "The {} is widely used.",
    "A short history of the {}.",
    "Many people compare {} with other terms.",
    "Is the {} a good choice for this work?",
    "This work is not licensed under the {}.",
    "It was never released under the {}.",
]

# Standard notices and opening clauses from the license texts.
LICENSE_CLAUSES = {
    "AGPL": [
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"
    ],
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License."
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:"
    ],
    "GPL": [
        "you can redistribute it and/or modify it under the terms of the GNU General Public License"
    ],
    "LGPL": [
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction'
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "proprietary": [
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ],
}

# Licenses outside the families above, used in negative examples.
OTHER_LICENSE_NAMES = [
    "Artistic License",
    "Eclipse Public License, version 2.0",
    "Open Government License 3.0",
    "same terms",
]

# Unrelated sentences that share vocabulary with license notices.
HARD_NEGATIVES = [
    "You need a fishing license to use this lake.",
    "The general public was not admitted.",
    "All seats are reserved, and passengers have rights.",
    "Version 2.0 was released under pressure.",
    "Doctors are licensed under state law.",
    "The domain is open to the public.",
]


def default_templates() -> dict[str, list[str]]:
    """Return each family's templates: every combination of grant sentence and license name, plus its clauses."""
    grants = {
        family: [grant.format(name) for grant, name in product(GRANT_TEMPLATES, names)]
        for family, names in LICENSE_NAMES.items()
    }
    return {
        family: grants.get(family, []) + LICENSE_CLAUSES.get(family, [])
        for family in sorted({*LICENSE_NAMES, *LICENSE_CLAUSES})
    }


def negative_examples() -> list[str]:
    """Return sentences that resemble license notices but do not grant a license from a known family."""
    mentions = [
        mention.format(name)
        for names in LICENSE_NAMES.values()
        for mention, name in product(MENTION_TEMPLATES, names)
    ]
    return (
        mentions
        + [
            grant.format(name)
            for grant, name in product(GRANT_TEMPLATES, OTHER_LICENSE_NAMES)
        ]
        + HARD_NEGATIVES
    )
