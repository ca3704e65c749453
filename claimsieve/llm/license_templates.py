"""Text templates for detecting common licenses and rights notices."""

# License categories, keyed by SPDX identifier where one exists.
CATEGORIES = {
    "MIT": "permissive",
    "Apache-2.0": "permissive",
    "BSD": "permissive",
    "ISC": "permissive",
    "CC-BY-4.0": "permissive",
    "CC0-1.0": "public domain",
    "Unlicense": "public domain",
    "GPL-2.0": "copyleft",
    "GPL-3.0": "copyleft",
    "LGPL-3.0": "copyleft",
    "AGPL-3.0": "copyleft",
    "MPL-2.0": "copyleft",
    "CC-BY-SA-4.0": "copyleft",
    "CC-BY-NC-4.0": "non-commercial",
    "CC-BY-ND-4.0": "restricted",
    "All-Rights-Reserved": "restricted",
}

_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", 2),
    "GPL-3.0": ("GNU General Public License", 3),
    "LGPL-3.0": ("GNU Lesser General Public License", 3),
    "AGPL-3.0": ("GNU Affero General Public License", 3),
}
_GNU_TEMPLATES = (
    "licensed under the {name}, version {version}",
    "under the terms of the {name} as published by the Free Software Foundation, either version "
    "{version} of the License",
)
_CREATIVE_COMMONS = {
    "CC-BY-4.0": ("BY", "Attribution"),
    "CC-BY-SA-4.0": ("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": ("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND-4.0": ("BY-ND", "Attribution-NoDerivatives"),
}
_CREATIVE_COMMONS_TEMPLATES = (
    "CC {short} 4.0",
    "Creative Commons {name} 4.0 International",
)

# (license ID, template) pairs. A template is the standard short notice or a key license sentence.
TEMPLATES = [
    ("MIT", "under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    ("Apache-2.0", "www.apache.org/licenses/LICENSE-2.0"),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("All-Rights-Reserved", "All rights reserved"),
    *[
        (license_id, template.format(name=name, version=version))
        for license_id, (name, version) in _GNU_LICENSES.items()
        for template in _GNU_TEMPLATES
    ],
    *[
        (license_id, template.format(short=short_name, name=name))
        for license_id, (short_name, name) in _CREATIVE_COMMONS.items()
        for template in _CREATIVE_COMMONS_TEMPLATES
    ],
]
