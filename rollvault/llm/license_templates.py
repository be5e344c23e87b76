"""Default templates for license scanning: license names and standard notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """License text to search for and the ``label`` to assign. ``exact`` requires a word-for-word match."""

    label: str
    text: str
    exact: bool = False


# Names and boilerplate phrases of common licenses.
PHRASES = (
    Template("mit", "MIT License", exact=True),
    Template("apache", "Apache License", exact=True),
    Template("gpl", "General Public License", exact=True),
    Template("lgpl", "Lesser General Public License", exact=True),
    Template("agpl", "Affero General Public License", exact=True),
    Template("mpl", "Mozilla Public License", exact=True),
    Template("bsd", "BSD License", exact=True),
    Template("isc", "ISC License", exact=True),
    Template("cc-by", "CC BY 4.0", exact=True),
    Template("cc-by-sa", "CC BY-SA", exact=True),
    Template("cc-by-nc", "CC BY-NC", exact=True),
    Template("cc-by-nd", "CC BY-ND", exact=True),
    Template("cc0", "CC0 1.0", exact=True),
    Template("all-rights-reserved", "All rights reserved", exact=True),
)

# Standard published notices used to apply common licenses to a work.
NOTICES = (
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
        and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
        subject to the following conditions: The above copyright notice and this permission notice shall be
        included in all copies or substantial portions of the Software.""",
    ),
    Template(
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied.""",
    ),
    Template(
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License,
        or (at your option) any later version.""",
    ),
    Template(
        "lgpl",
        """This library is free software; you can redistribute it and/or modify it under the terms of the GNU
        Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the
        License, or (at your option) any later version.""",
    ),
    Template(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    Template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: 1. Redistributions of source code must retain the
        above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in
        binary form must reproduce the above copyright notice, this list of conditions and the following
        disclaimer in the documentation and/or other materials provided with the distribution.""",
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in
        all copies.""",
    ),
    Template(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
        compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
    ),
)

TEMPLATES = (*PHRASES, *NOTICES)
