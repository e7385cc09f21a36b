"""Default templates for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies a license. A match needs a ``min_score`` fraction of its words, in order.

    If ``min_score`` is 1, the words must also be contiguous.
    """

    label: str
    text: str
    min_score: float = 0.7


# The phrases most commonly used to declare a license.
BASE_PHRASES = (
    Template("mit", "under the mit license", 1),
    Template("apache-2", "apache license version 2", 1),
    Template("cc-by-nc", "cc by nc", 1),
)

FURTHER_PHRASES = (
    Template("agpl-3", "gnu affero general public license", 1),
    Template("all-rights-reserved", "all rights reserved", 1),
    Template("cc-by", "cc by 4.0", 1),
    Template("cc-by-nc", "creative commons attribution noncommercial", 1),
    Template("cc-by-nd", "cc by nd", 1),
    Template("cc-by-sa", "cc by sa", 1),
    Template("cc-by-sa", "creative commons attribution sharealike", 1),
    Template("cc0", "cc0 1.0 universal", 1),
    Template("gpl-2", "gnu general public license version 2", 1),
    Template("gpl-3", "gnu general public license version 3", 1),
    Template("lgpl", "gnu lesser general public license", 1),
)

# The standard notices that these public licenses ask authors to include in their work.
NOTICES = (
    Template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met: Redistributions of source code"
        " must retain the above copyright notice, this list of conditions and the following"
        " disclaimer.",
    ),
    Template(
        "gpl-2",
        "This program is free software; you can redistribute it and/or modify it under the terms"
        " of the GNU General Public License as published by the Free Software Foundation; either"
        " version 2 of the License, or (at your option) any later version.",
    ),
    Template(
        "gpl-3",
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU General Public License as published by the Free Software Foundation, either"
        " version 3 of the License, or (at your option) any later version.",
    ),
    Template(
        "agpl-3",
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU Affero General Public License as published by the Free Software Foundation,"
        " either version 3 of the License, or (at your option) any later version.",
    ),
    Template(
        "lgpl",
        "This library is free software; you can redistribute it and/or modify it under the terms"
        " of the GNU Lesser General Public License as published by the Free Software Foundation;"
        " either version 2.1 of the License, or (at your option) any later version.",
    ),
    Template(
        "lgpl",
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU Lesser General Public License as published by the Free Software Foundation,"
        " either version 3 of the License, or (at your option) any later version.",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to"
        " copy, modify, publish, use, compile, sell, or distribute this software",
    ),
)

TEMPLATES = (*BASE_PHRASES, *FURTHER_PHRASES, *NOTICES)
