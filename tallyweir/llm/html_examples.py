"""Generate weakly supervised training examples for the block labeller from unlabelled pages.

Labels are derived from semantic markup. The data is augmented by filling synthetic layouts with
the pages' text and masking the roles in some examples. This exposes the network to more layouts
than the sample contains and teaches it to classify blocks from context alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html import escape
from random import Random

from tallyweir.llm.html_blocks import (
    CONTENT_MASK,
    BOILERPLATE_MASK,
    HEADING_MASK,
    PROSE_BITS,
    ROLE_BITS,
    Block,
    split_blocks,
)

Example = tuple[list[Block], list[bool]]

HEADLINE_TEMPLATE = "<h1>{phrase}</h1>"
ARTICLE_TEMPLATES = (
    *["<p>{text}</p>"] * 8,
    "<p>{phrase}</p>",
    "<p>{phrase} <a>{phrase}</a></p>",
    "<div>{text}</div>",
    "<h2>{phrase}</h2>",
    "<h2>{phrase}</h2><p>{phrase}</p>",
    "<h3>{phrase}</h3><p>{text}</p>",
    "<section><h3>{phrase}</h3><p>{text}</p></section>",
    "<ul><li>{phrase}<li>{text}</ul>",
    "<blockquote><p>{text}</p></blockquote>",
    "<pre>{text}</pre>",
    "<table><tr><th>{phrase}<td>{phrase}</table>",
    "<figure><figcaption>{phrase}</figcaption></figure>",
)
BOILERPLATE_TEMPLATES = (
    *["<ul><li><a>{phrase}</a><li><a>{phrase}</a><li><a>{phrase}</a></ul>"] * 2,
    "<div><a>{phrase}</a> <a>{phrase}</a></div>",
    "<div>{phrase}</div>",
    "<p>{phrase}</p>",
)
BOILERPLATE_HEADINGS = ("", "<h2>{phrase}</h2>", "<h3>{phrase}</h3>")
# Boilerplate that resembles article text: comments, teasers and notices.
COMMENT_TEMPLATES = ("<div>{phrase}<p>{text}</p></div>", "<div><p>{text}</p></div>")
TEXT_HEAVY_TEMPLATES = (
    *COMMENT_TEMPLATES,
    "<div><h3><a>{phrase}</a></h3><p>{text}</p></div>",
    "<p>{text}</p>",
)
CONTAINER_TEMPLATES = (
    *['<div class="{names}">{parts}</div>'] * 7,
    '<table class="{names}"><tr><td>{parts}</td></tr></table>',
)
# Role combinations that can be masked in a training example.
ALL_ROLES_MASK = BOILERPLATE_MASK | CONTENT_MASK
ROLE_DROPOUT_MASKS = (
    0,
    0,
    0,
    CONTENT_MASK,
    BOILERPLATE_MASK,
    ALL_ROLES_MASK - ROLE_BITS["main"],
    ALL_ROLES_MASK,
    ALL_ROLES_MASK,
)


def labels_from_markup(blocks: Sequence[Block]) -> list[bool]:
    """Return whether each block is main text, based on its markup.

    Main text is any non-boilerplate block with the ``article`` role, falling back to the ``main``
    role. The article's headline is included even if it is inside a header.
    """

    def is_headline(block: Block) -> bool:
        is_article_heading = (
            block.path & ROLE_BITS["article"] and block.path & HEADING_MASK
        )
        return bool(
            is_article_heading
            or (block.path & CONTENT_MASK and block.path & PROSE_BITS["h1"])
        )

    def is_content_candidate(block: Block) -> bool:
        return (
            not block.path
            & BOILERPLATE_MASK
            & ~(ROLE_BITS["header"] * is_headline(block))
        )

    for role_bit in (ROLE_BITS["article"], ROLE_BITS["main"]):
        if any(
            block.path & role_bit and is_content_candidate(block) for block in blocks
        ):
            return [
                is_content_candidate(b) and bool(b.path & role_bit or is_headline(b))
                for b in blocks
            ]
    return [False] * len(blocks)


def generate_training_examples(
    pages: Sequence[str], num_layouts: int, seed: int
) -> Iterator[Example]:
    """Yield pages with article markup, then ``num_layouts`` synthetic ones from all pages' text."""
    rng, texts = Random(seed), []
    for blocks in map(split_blocks, pages):
        texts += [block.text for block in blocks if not block.link_share]
        if any(
            block.path & (ROLE_BITS["article"] | BOILERPLATE_MASK)
            == ROLE_BITS["article"]
            for block in blocks
        ):
            yield blocks, labels_from_markup(blocks)
    for dropout_mask in rng.choices(ROLE_DROPOUT_MASKS, k=num_layouts):
        blocks = split_blocks(
            _LayoutGenerator(rng, texts or ["Some plain words. " * 9]).page(
                dropout_mask
            )
        )
        yield [
            _mask_roles(block, dropout_mask) for block in blocks
        ], labels_from_markup(blocks)


def _mask_roles(block: Block, dropout_mask: int) -> Block:
    """Hide roles, but not furniture inside the article, which nothing else would give away."""
    effective_mask = (
        dropout_mask & CONTENT_MASK
        if block.path & ROLE_BITS["article"]
        else dropout_mask
    )
    return block._replace(path=block.path & ~effective_mask)


@dataclass(frozen=True)
class _LayoutGenerator:
    """Generates random HTML pages from sample texts."""

    random: Random
    texts: Sequence[str]

    def page(self, dropout_mask: int) -> str:
        """Generate a page. If roles will be masked, keep the article recognizable without them."""
        rng = self.random
        if dropout_mask:
            body = self._fill(ARTICLE_TEMPLATES[:1], 1)
            body += self._fill(ARTICLE_TEMPLATES, rng.choice((0, 1, 3, 6, 20)))
            rng.shuffle(body)
        else:
            templates = ARTICLE_TEMPLATES + BOILERPLATE_TEMPLATES[1:]
            body = self._fill(templates, rng.choice((0, 1, 1, 2, 4, 8, 30)))
        for container in self._furniture(rng.choice((0, 0, 2)), 0):
            body.insert(rng.randint(0, len(body)), container)
        if rng.random() < 0.3:
            body = [self._box("", body)]
        headlines = [HEADLINE_TEMPLATE] * 8 + [
            f"<header>{HEADLINE_TEMPLATE}</header>",
            "",
        ]
        role = "article" if dropout_mask else rng.choice(("article", "article", "main"))
        content = self._box(role, self._fill(headlines, 1) + body)
        if rng.random() < 0.3:
            content += self._discussion()
        if rng.random() < 0.5:
            unmarked_boilerplate = self._fill(
                BOILERPLATE_TEMPLATES, rng.randint(0, 2) * (not dropout_mask)
            )
            unmarked_boilerplate *= role == "article"
            before = self._furniture(1, dropout_mask)
            after = self._furniture(2, dropout_mask)
            content = self._box(
                "main",
                [
                    *before,
                    *unmarked_boilerplate[:1],
                    content,
                    *unmarked_boilerplate[1:],
                    *after,
                ],
            )
        leading_boilerplate = [self._masthead()] * (
            rng.random() < 0.4
        ) + self._furniture(3, dropout_mask)
        page = self._box(
            "", [*leading_boilerplate, content, *self._furniture(3, dropout_mask)]
        )
        return rng.choice(("", "<html><body>")) + page

    def _masthead(self) -> str:
        site_title = self._fill(
            [HEADLINE_TEMPLATE, HEADLINE_TEMPLATE, "<h1><a>{phrase}</a></h1>"], 1
        )
        return self._box(
            "header",
            site_title + self._fill(BOILERPLATE_TEMPLATES, self.random.randint(0, 1)),
        )

    def _discussion(self) -> str:
        heading = self._fill(BOILERPLATE_HEADINGS, 1)
        comments = self._fill(
            [self.random.choice(COMMENT_TEMPLATES)], self.random.randint(0, 10)
        )
        return self._box("comments", heading + comments)

    def _furniture(self, max_containers: int, dropout_mask: int) -> list[str]:
        rng, containers = self.random, []
        roles = [role for role, bit in ROLE_BITS.items() if bit & BOILERPLATE_MASK]
        for role in rng.choices(roles, k=rng.randint(0, max_containers)):
            fragments = self._fill(("", *BOILERPLATE_HEADINGS), 1)
            if (random_value := rng.random()) < 0.5:
                fragments += self._fill(
                    (*BOILERPLATE_TEMPLATES * 2, HEADLINE_TEMPLATE), rng.randint(1, 2)
                )
            elif random_value < 0.8 or dropout_mask & BOILERPLATE_MASK:
                fragments += self._fill(
                    [rng.choice(TEXT_HEAVY_TEMPLATES)], rng.choice((1, 1, 2, 6))
                )
            else:
                fragments += self._fill(
                    (*ARTICLE_TEMPLATES, HEADLINE_TEMPLATE), rng.randint(1, 6)
                )
                if role not in ("form", "header"):
                    fragments = [
                        self._box(rng.choice(("", "article", "content")), fragments)
                    ]
            containers.append(self._box(role, fragments))
        return containers

    def _fill(self, templates: Sequence[str], count: int) -> list[str]:
        rng = self.random
        samples = zip(rng.choices(templates, k=count), rng.choices(self.texts, k=count))
        return [
            template.format(
                text=escape(text), phrase=escape(text[: rng.randint(2, 60)])
            )
            for template, text in samples
        ]

    def _box(self, class_name: str, fragments: Sequence[str]) -> str:
        random_class = "".join(
            self.random.choices("bcdfgjklqvwxz", k=self.random.choice((0, 4)))
        )
        return self.random.choice(CONTAINER_TEMPLATES).format(
            names=f"{class_name} {random_class}", parts="".join(fragments)
        )
