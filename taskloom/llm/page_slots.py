"""Match a page against its site's token equivalence classes and extract the article from the remaining slots."""

from collections import Counter, defaultdict
from collections.abc import Container, Iterable, Mapping, Sequence

from taskloom.llm.html_outline import (
    CONTAINER_TAGS,
    TextBlock,
    Element,
    PageOutline,
    ElementRole,
)

# Minimum share of its parent's slot text that an element must hold to be treated as containing the article.
MAIN_CONTENT_SHARE = 0.6
# Pages that are almost entirely template are duplicates of one another, so their shared text is really an article.
MIN_SLOT_SHARE = 0.05


def get_class_token_orders(
    tokens: Sequence[int], class_by_token: Mapping[int, int]
) -> dict[int, list[int] | None]:
    """Map each class on a page to its token order, or to None if the order differs between repetitions."""
    occurrences = defaultdict(list)
    for token in tokens:
        if token in class_by_token:
            occurrences[class_by_token[token]].append(token)
    orders = {}
    for class_id, class_tokens in occurrences.items():
        order = list(dict.fromkeys(class_tokens))
        orders[class_id] = (
            order if class_tokens == order * (len(class_tokens) // len(order)) else None
        )
    return orders


def build_class_hierarchy(
    tokens: Sequence[int], orders: Mapping[int, list[int] | None]
) -> dict[int, int | None]:
    """Map each ordered, properly nested class to its parent class, or to None if it has no parent.

    Two classes nest if each repetition of one lies outside the other or between two of its consecutive tokens. When
    two classes overlap without nesting, the one with the higher id is dropped.
    """
    class_by_token = {
        token: class_id for class_id, order in orders.items() for token in order or ()
    }
    parents, overlapping, stack = {}, set(), []
    for token in tokens:
        if (class_id := class_by_token.get(token)) is None:
            continue
        if token == orders[class_id][0]:
            parents.setdefault(class_id, stack[-1] if stack else None)
            stack.append(class_id)
        depth = len(stack) - 1
        while stack[depth] != class_id:
            overlapping.add(max(class_id, stack[depth]))
            depth -= 1
        if token == orders[class_id][-1]:
            del stack[depth]
    return {
        class_id: parent
        for class_id, parent in parents.items()
        if class_id not in overlapping
    }


def _count_chars_by_element(
    page: PageOutline, blocks: Iterable[TextBlock]
) -> Counter[Element]:
    char_counts = Counter()
    for block in blocks:
        char_counts[block.element] += len(block.text)
    for element in reversed(page.elements[1:]):
        if element in char_counts:
            char_counts[element.parent] += char_counts[element]
    return char_counts


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    result = set()
    for element in elements:
        while element and element not in result:
            result.add(element)
            element = element.parent
    return result


def _with_descendants(page: PageOutline, elements: Iterable[Element]) -> set[Element]:
    result = set(elements)
    for element in page.elements:
        if element.parent in result:
            result.add(element)
    return result


class ContentSlots:
    """The text blocks of a page that are neither in ``template_tokens`` nor marked up as boilerplate."""

    def __init__(self, page: PageOutline, template_tokens: Container[int]):
        self._page = page
        # An element with the headline and most of the text is a page wrapper, even if its tag or name suggests boilerplate.
        char_counts = _count_chars_by_element(page, page.blocks)
        landmarks = _with_ancestors(
            element for element in page.elements if element.tag in ("h1", "main")
        )
        wrappers = {
            element
            for element in landmarks
            if 2 * char_counts[element] > char_counts[page.root]
            and element.tag != "header"
        }
        boilerplate, self._headers = (
            _with_descendants(
                page,
                {element for element in page.elements if element.purpose is role}
                - wrappers,
            )
            for role in (ElementRole.FURNITURE, ElementRole.HEADER)
        )
        content_blocks = [
            block for block in page.blocks if block.element not in boilerplate
        ]
        self._blocks = [
            block for block in content_blocks if block.token not in template_tokens
        ]
        prose_blocks = [
            block
            for block in content_blocks
            if not block.is_link and block.element not in self._headers
        ]
        # Duplicate pages get the same hash regardless of their boilerplate, headers and links.
        self.content_hash = hash(tuple(block.token for block in prose_blocks))
        self.fixed_characters = sum(
            len(block.text) for block in prose_blocks if block.token in template_tokens
        )
        self.characters = _count_chars_by_element(
            page,
            (block for block in prose_blocks if block.token not in template_tokens),
        )

    def _main_element(self, site_char_counts: Mapping[int, int]) -> Element:
        """Find the main content element by descending while one container holds most of the site-wide slot text.

        Outside the template, the page's own character counts are used, and only containers with children qualify.
        """
        headline_ancestors = _with_ancestors(
            block.element for block in self._blocks if block.element.tag == "h1"
        )
        article_ancestors = _with_ancestors(
            element
            for element in headline_ancestors
            if element.tag in ("article", "main")
        )
        main = self._page.root
        while main.tag != "article":
            token_counts = Counter(child.token for child in main.children)

            def get_text_share(child: Element) -> float:
                if site_char_counts.get(main.token) and child.token in site_char_counts:
                    return site_char_counts[child.token] / site_char_counts[main.token]
                return (
                    self.characters[child] / self.characters[main]
                    if child.children
                    else 0
                )

            candidates = [
                (child in article_ancestors, get_text_share(child), child)
                for child in main.children
                if child.tag in CONTAINER_TAGS
                and token_counts[child.token] == 1
                and self.characters[child]
            ]
            is_article, best_share, best_child = max(
                candidates,
                key=lambda candidate: candidate[:2],
                default=(False, 0, None),
            )
            has_own_paragraphs = any(
                child.tag == "p" and self.characters[child] for child in main.children
            )
            if not is_article and (
                best_share < MAIN_CONTENT_SHARE
                or (has_own_paragraphs and best_child not in headline_ancestors)
            ):
                break
            main = best_child
        return main

    def article(self, site_char_counts: Mapping[int, int]) -> list[str]:
        """Return the main element's slot texts, prepending the headline if it appears just before that element."""
        main = self._main_element(site_char_counts)
        main_subtree = _with_descendants(self._page, [main])
        is_whole_page = main.tag in ("", "html", "body")
        headline, body = [], []
        for block in self._blocks:
            element = block.element
            is_heading = block.element.tag[1:].isdigit()
            if element not in main_subtree:
                if element.tag == "h1" and element not in self._headers and not body:
                    headline = [block]
            elif element in self._headers:
                if is_heading and not is_whole_page:
                    body.append(block)
            elif (
                not block.is_link
                or is_heading
                or element.tag == "p"
                or main.tag == "article"
            ):
                body.append(block)
        has_headline = any(block.element.tag == "h1" for block in body)
        return [block.text for block in (body if has_headline else headline + body)]
