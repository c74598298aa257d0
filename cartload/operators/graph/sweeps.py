"""The steps of a Louvain sweep, run on each block of a partitioned graph.

A block holds some `nodes` (node, degree), their `links` (node, neighbour, degree, weight) and
`members`, the community assignments in node order. A hub's links would not fit in one block, so
they are co-located with the hub's neighbours as `hub_links`. Community totals are aggregated from
one partial sum per block, routed by community id, so a community can also be of any size.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd

from cartload.functions.sampling import hash_uniform_numpy
from cartload.operators.blocks import Block, Step, Tables

# Maps node ids to a boolean mask of the active nodes, those allowed to move in this round.
NodeSelector = Callable[[pd.Series], np.ndarray]

CANDIDATE_COLUMNS = ["node", "community", "degree", "volume"]


def build_init_steps() -> list[Step]:
    """Build the steps that compute each community's volume, the sum of its members' degrees."""
    return [
        lambda block: _assign_communities(block, block["members"].community),
        partial(_aggregate_volumes, ["members"]),
    ]


def build_move_steps(
    turn: NodeSelector, seed: int, hubs: list[int], total_degree: int
) -> list[Step]:
    """Build the steps for one round of local moves by the nodes that `turn` selects."""
    return [
        partial(_offer, turn, hubs),
        partial(_compute_gains, turn, hubs, total_degree),
        partial(_propose_moves, total_degree),
        partial(_aggregate_volumes, ["members", "wishes"]),
        partial(_accept_moves, seed),
        partial(_aggregate_volumes, ["members"]),
    ]


def build_modularity_steps(hubs: list[int], total_degree: int) -> list[Step]:
    """Build the steps that compute `quality`, each block's modularity contribution as an integer string.

    The contributions sum to a multiple of the modularity, minus a graph-specific constant.
    """

    def send_communities(block: Block) -> Tables:
        links = block["links"]
        members = _get_members(block)[["node", "community"]]
        messages = _build_neighbour_messages(
            block, members, links[links.neighbour < links.node], hubs
        )
        return _select_tables(block, "members", "totals") | {"news": messages}

    def compute_partial_modularity(block: Block) -> Tables:
        members = _get_members(block)
        local_assignments = members[["node", "community"]]
        community_by_node = (
            pd.concat([local_assignments, block["news"]])
            .drop_duplicates("node")
            .set_index("node")
            .community
        )
        links = pd.concat([block["links"], block["hub_links"]])
        links = links[links.node < links.neighbour]
        internal_weight = 2 * int(
            links.weight[
                links.node.map(community_by_node)
                == links.neighbour.map(community_by_node)
            ].sum()
        )
        degree_by_volume = members.groupby("volume").degree.sum()
        squared_volume_sum = sum(
            int(volume) * int(degree) for volume, degree in degree_by_volume.items()
        )
        quality = pd.DataFrame(
            {"part": [str(internal_weight * total_degree - squared_volume_sum)]}
        )
        return _select_tables(block, "members", "totals") | {"quality": quality}

    return [send_communities, compute_partial_modularity]


def list_members(block: Block) -> Tables:
    """Return the full `members` table as (node, degree, community, volume)."""
    return {"members": _get_members(block)}


def _offer(turn: NodeSelector, hubs: list[int], block: Block) -> Tables:
    """Send each active node its neighbours' communities."""
    members = _get_members(block)
    links = block["links"]
    hub_links = block["hub_links"]
    is_active = turn(members.node)
    is_active_singleton = is_active & (members.volume == members.degree)
    node_states = members.drop(columns="degree").assign(loose=is_active_singleton)
    active_hubs = members[is_active & members.node.isin(hubs)]
    candidates = _options(hub_links[turn(hub_links.node)], node_states, active_hubs)
    candidates = candidates.groupby(CANDIDATE_COLUMNS, as_index=False).sum()
    return _select_tables(block, "members", "totals") | {
        "news": _build_neighbour_messages(
            block, node_states, links[turn(links.neighbour)], hubs
        ),
        "options": candidates.assign(to=candidates.community),
    }


def _compute_gains(
    turn: NodeSelector, hubs: list[int], total_degree: int, block: Block
) -> Tables:
    """Compute modularity gains for a node's current and best community, if it is a hub or they differ."""
    members = _get_members(block)
    links = block["links"]
    active_non_hubs = members[turn(members.node) & ~members.node.isin(hubs)]
    candidates = _options(links[turn(links.node)], block["news"], active_non_hubs)
    candidates = (
        pd.concat([candidates, block["options"]])
        .groupby(CANDIDATE_COLUMNS, as_index=False)
        .sum()
    )
    volume_without_node = candidates.volume - candidates.is_own * candidates.degree
    candidates["gain"] = candidates.weight - candidates.degree * (
        volume_without_node / total_degree
    )
    best_moves = _select_best_community(candidates)
    best_moves = best_moves[best_moves.is_own == 0]
    may_move = candidates.node.isin(best_moves.node) | candidates.node.isin(hubs)
    candidates = pd.concat(
        [best_moves, candidates[may_move & (candidates.is_own == 1)]]
    )
    candidates = candidates.drop(columns=["volume", "weight"])
    return _select_tables(block, "members") | {
        "options": candidates.assign(to=candidates.node)
    }


def _propose_moves(total_degree: int, block: Block) -> Tables:
    """Propose moves, each with a `tolerance`: how much the target's volume can grow before the gain is lost."""
    candidates = block["options"]
    best_moves = _select_best_community(candidates)
    best_moves = best_moves[best_moves.is_own == 0]
    net_gain = best_moves.gain - best_moves.node.map(
        candidates[candidates.is_own == 1].set_index("node").gain
    )
    tolerance = net_gain * total_degree / best_moves.degree
    proposals = best_moves[["node", "degree", "community"]].assign(tolerance=tolerance)
    return _select_tables(block, "members") | {
        "wishes": proposals,
        "shares": _compute_partial_volumes(block, proposals),
    }


def _accept_moves(seed: int, block: Block) -> Tables:
    """Apply the proposed moves, sampling them when too many nodes target the same community.

    Each proposal assumes no other node moves. Without sampling, all of a hub's neighbours would join it.
    """
    proposals = block["wishes"]
    community = block["members"].community.to_numpy(copy=True)
    competing_volume = (
        _get_community_volume(block, proposals.community) - proposals.degree
    )
    accepted = proposals[
        hash_uniform_numpy(proposals.node, seed=seed) * competing_volume
        <= proposals.tolerance
    ]
    community[block["nodes"].node.searchsorted(accepted.node)] = accepted.community
    return _assign_communities(block, community)


def _options(
    links: pd.DataFrame, node_states: pd.DataFrame, members: pd.DataFrame
) -> pd.DataFrame:
    candidates = links.merge(
        node_states.rename(columns={"node": "neighbour"}), on="neighbour"
    )
    # Two singletons that both move would only swap communities, so the higher id joins the lower.
    candidates = candidates.loc[
        ~candidates.loose | (candidates.neighbour < candidates.node),
        [*CANDIDATE_COLUMNS, "weight"],
    ]
    return pd.concat([candidates.assign(is_own=0), members.assign(weight=0, is_own=1)])


def _select_best_community(candidates: pd.DataFrame) -> pd.DataFrame:
    """Select each node's highest-gain community. Ties go to its current one, then to the highest id."""
    top_candidates = candidates[
        candidates.gain == candidates.groupby("node").gain.transform("max")
    ]
    return top_candidates.sort_values(["node", "is_own", "community"]).drop_duplicates(
        "node", keep="last"
    )


def _build_neighbour_messages(
    block: Block, node_states: pd.DataFrame, links: pd.DataFrame, hubs: list[int]
) -> pd.DataFrame:
    """Route each node's state to the blocks holding the reverse of its `links`; broadcast hub states."""
    links = links[~links.neighbour.isin(hubs)]
    routed = block.copies(
        node_states,
        node_states.node.searchsorted(links.node),
        links.neighbour.to_numpy(),
    )
    return pd.concat([routed, block.to_all(node_states[node_states.node.isin(hubs)])])


def _assign_communities(block: Block, community: np.ndarray | pd.Series) -> Tables:
    members = block["nodes"].assign(community=community)
    return {
        "members": members[["community"]],
        "shares": _compute_partial_volumes(block, members),
    }


def _compute_partial_volumes(block: Block, members: pd.DataFrame) -> pd.DataFrame:
    partial_volumes = members.groupby("community", as_index=False).degree.sum()
    return partial_volumes.assign(sender=block.number, to=partial_volumes.community)


def _aggregate_volumes(kept: list[str], block: Block) -> Tables:
    """Sum the partial volumes per community and send the total back to each contributing block."""
    partial_volumes = block["shares"]
    total_volume = partial_volumes.groupby("community").degree.transform("sum")
    totals = partial_volumes[["community"]].assign(
        total=total_volume, to=partial_volumes.sender
    )
    return _select_tables(block, *kept) | {"totals": totals}


def _get_community_volume(block: Block, community: pd.Series) -> pd.Series:
    return community.map(block["totals"].set_index("community").total)


def _get_members(block: Block) -> pd.DataFrame:
    community = block["members"].community
    return block["nodes"].assign(
        community=community, volume=_get_community_volume(block, community)
    )


def _select_tables(block: Block, *names: str) -> Tables:
    return {name: block[name] for name in names}
