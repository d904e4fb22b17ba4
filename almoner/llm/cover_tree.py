"""Cover trees over unit vectors, and all pairs of two trees within an angle.

A tree's levels have halving radii: a node covers all vectors within its
level's radius of its centre, and its children cover the same vectors with
half the radius. Two trees are walked together. A pair of nodes is dropped when their
centres are so far apart that no two of their vectors can be near, and
accepted whole when all of them must be; only what lies between is refined.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

TOP_RADIUS = 1.0
LEAST_RADIUS = 2.0 ** -10
SLACK = 1e-9
CHUNK = 512


@dataclass
class Tree:
    """Nodes level by level; the children of a node follow each other. A node
    without children is one vector. ``weight`` counts the copies of its vectors."""
    centre: np.ndarray
    radius: np.ndarray
    weight: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    @staticmethod
    def names() -> list[str]:
        return [f.name for f in fields(Tree)]


def _cover(vectors: np.ndarray, members: np.ndarray, radius: float) -> list[np.ndarray]:
    """``members`` in groups within ``radius`` of their first member."""
    groups = []
    while len(members):
        near = vectors[members] @ vectors[members[0]] >= np.cos(radius)
        near[0] = True
        groups.append(members[near])
        members = members[~near]
    return groups


def build(vectors: np.ndarray, copies: np.ndarray) -> tuple[Tree, int]:
    """The tree of unit vectors and its number of top nodes."""
    nodes = _cover(vectors, np.arange(len(vectors)), TOP_RADIUS)
    tops, radius, first, children = len(nodes), TOP_RADIUS, [], []
    done = 0
    while done < len(nodes):
        radius /= 2
        level, done = nodes[done:], len(nodes)
        for members in level:
            if len(members) == 1:
                parts = []
            elif radius < LEAST_RADIUS:
                parts = [members[k:k + 1] for k in range(len(members))]
            else:
                parts = _cover(vectors, members, radius)
            first.append(len(nodes))
            children.append(len(parts))
            nodes += parts
    widest = [0.0 if len(m) == 1 else float(np.arccos(np.clip((vectors[m] @ vectors[m[0]]).min(), -1, 1))) for m in nodes]
    return Tree(np.array([m[0] for m in nodes]), np.array(widest), np.array([copies[m].sum() for m in nodes]),
                np.array(first), np.array(children)), tops


def _children(tree: Tree, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The children of each of ``nodes``, and which of ``nodes`` each belongs to."""
    of = np.repeat(np.arange(len(nodes)), tree.children[nodes])
    starts = np.cumsum(tree.children[nodes]) - tree.children[nodes]
    return tree.first_child[nodes][of] + np.arange(len(of)) - starts[of], of


def _top_pairs(a: Tree, va: np.ndarray, tops_a: int, b: Tree, vb: np.ndarray, tops_b: int, angle: float, same: bool):
    """Pairs of top nodes that may hold a near pair."""
    right, left_found, right_found = vb[b.centre[:tops_b]].T, [], []
    cos_b, sin_b = np.cos(b.radius[:tops_b]), np.sin(b.radius[:tops_b])
    for first in range(0, tops_a, CHUNK):
        rows = slice(first, min(first + CHUNK, tops_a))
        reach = angle + a.radius[rows, None]  # with the other radius at most 2.5, where the cosine still falls
        near = va[a.centre[rows]] @ right >= np.cos(reach) * cos_b - np.sin(reach) * sin_b - SLACK
        i, j = np.nonzero(near)
        keep = i + first <= j if same else slice(None)
        left_found.append(i[keep] + first)
        right_found.append(j[keep])
    return np.concatenate(left_found), np.concatenate(right_found)


def near_pairs(a: Tree, va: np.ndarray, tops_a: int, b: Tree, vb: np.ndarray, tops_b: int,
               cosine: float, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many vectors (copies counted) of the other tree are within reach of each vector of
    ``a`` and of ``b``, and links (row of a, row of b, tree of each) that connect
    all that are near each other. With ``same``, both are one tree, and a
    vector is near itself."""
    angle = float(np.arccos(cosine))
    add = [np.zeros(len(a.centre), np.int64), np.zeros(len(b.centre), np.int64)]
    whole = [np.zeros(len(a.centre), bool), np.zeros(len(b.centre), bool)]
    links = []
    i, j = _top_pairs(a, va, tops_a, b, vb, tops_b, angle, same)
    while len(i):
        cos = np.empty(len(i))
        for first in range(0, len(i), 1 << 16):
            part = slice(first, first + (1 << 16))
            cos[part] = np.einsum("ij,ij->i", va[a.centre[i[part]]], vb[b.centre[j[part]]])
        reach = a.radius[i] + b.radius[j]
        own = (i == j) if same else np.zeros(len(i), bool)
        single = (a.children[i] == 0) & (b.children[j] == 0)
        near = np.where(single, (cos >= cosine) | own, (reach <= angle) & ((cos >= np.cos(np.maximum(angle - reach, 0)) + SLACK) | own))
        np.add.at(add[0], i[near], b.weight[j[near]])
        other = near & ~own
        np.add.at(add[1], j[other], a.weight[i[other]])
        whole[0][i[near]], whole[1][j[near]] = True, True
        links.append(np.stack([a.centre[i[other]], b.centre[j[other]]], axis=1))
        open_ = ~near & ~single & (cos >= np.cos(np.minimum(angle + reach, np.pi)) - SLACK)
        i, j, own = i[open_], j[open_], own[open_]
        split_a = (a.radius[i] >= b.radius[j]) & (a.children[i] > 0) & ~own
        new_i, of = _children(a, i[split_a])
        found = [(new_i, j[split_a][of])]
        rest = ~split_a & ~own
        new_j, of = _children(b, j[rest])
        found.append((i[rest][of], new_j))
        for node in i[own]:  # a node with itself: each two of its children once
            kids = np.arange(a.first_child[node], a.first_child[node] + a.children[node])
            found.append(tuple(kids[k] for k in np.triu_indices(len(kids))))
        i, j = (np.concatenate(x) for x in zip(*found))
        if same:
            i, j = np.minimum(i, j), np.maximum(i, j)
    results, tied = [], []
    if same:
        add[0] += add[1]
        whole[0] |= whole[1]
    for side, tree, vectors in ((0, a, va), (1, b, vb)):
        for node in np.flatnonzero(tree.children > 0):  # what holds for a node holds for its children
            kids = slice(tree.first_child[node], tree.first_child[node] + tree.children[node])
            add[side][kids] += add[side][node]
            if whole[side][node]:
                whole[side][kids] = True
                tied.append(np.stack([np.full(tree.children[node], side), tree.centre[kids], np.full(tree.children[node], tree.centre[node])], axis=1))
        near = np.zeros(len(vectors), np.int64)
        leaf = tree.children == 0
        near[tree.centre[leaf]] = add[side][leaf]
        results.append(near)
        if same:
            break
    links = np.concatenate(links) if links else np.zeros((0, 2), np.int64)
    tied = np.concatenate(tied) if tied else np.zeros((0, 3), np.int64)
    return results, links, tied[tied[:, 1] != tied[:, 2]]
