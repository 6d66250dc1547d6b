"""Templates for detecting common licenses, taken from their public texts and standard notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text for a license ``label``. ``tolerance`` is the maximum edit distance as a fraction of its words."""

    label: str
    text: str
    tolerance: float = 0.2


# Common one-line license mentions, which must match word for word.
MENTION_TEMPLATES = (
    Template("mit", "under the MIT License", 0),
    Template("apache-2", "Apache License, Version 2", 0),
    Template("cc-by-nc", "CC BY-NC", 0),
)

NOTICE_TEMPLATES = (
    Template("agpl", "GNU Affero General Public License", 0),
    Template("all-rights-reserved", "All rights reserved", 0),
    Template(
        "apache-2",
        """you may not use this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
        0.1,
    ),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0", 0),
    Template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met""",
    ),
    Template("cc-by", "Creative Commons Attribution 4.0 International", 0),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial", 0),
    Template("cc-by-sa", "CC BY-SA", 0),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike", 0),
    Template("cc0", "CC0 1.0 Universal", 0),
    Template("gpl", "under the GNU General Public License", 0),
    Template(
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation""",
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies""",
    ),
    Template("lgpl", "GNU Lesser General Public License", 0),
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software""",
    ),
    Template("mit", "SPDX-License-Identifier: MIT", 0),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

TEMPLATES = MENTION_TEMPLATES + NOTICE_TEMPLATES
