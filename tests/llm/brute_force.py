"""Brute-force reference implementations for the corpus operators."""


def min_reachable_nodes(nodes, edges):
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def all_segmentations(text, pieces):
    """Return every segmentation of the text into the given pieces."""
    if not text:
        return [[]]
    prefixes = filter(text.startswith, pieces)
    return [
        [piece, *rest]
        for piece in prefixes
        for rest in all_segmentations(text[len(piece) :], pieces)
    ]
