import numpy as np
import pytest

from tests.comparing import assert_close, to_matrix

MOVE_KEY = ["episode_id", "step_no"]


@pytest.fixture
def moves(table):
    return (
        table("agent_moves")
        .drop_duplicates(MOVE_KEY)
        .sort_values(MOVE_KEY, ignore_index=True)
    )


@pytest.fixture
def screens(table):
    frames = table("game_frames").sort_values(["game_id", "frame_no"])
    valid_frames = frames[frames.rgb.map(len) == 100_800].itertuples()
    return {
        (row.game_id, row.frame_no): np.frombuffer(row.rgb, np.uint8)
        .reshape(210, 160, 3)
        .astype(int)
        for row in valid_frames
    }


def test_epsilon_greedy_follows_decay_schedule(run, moves):
    result = run("epsilon_greedy_actions", *MOVE_KEY, decay_steps=len(moves) // 2)
    assert (
        result.global_step[moves.sort_values(["logged_at", *MOVE_KEY]).index]
        == np.arange(len(moves))
    ).all()
    assert_close(
        result.epsilon,
        np.maximum(0.1, 1 - 0.9 * result.global_step / (len(moves) // 2)),
    )
    rewards = moves.reward.where(np.isfinite(moves.reward), 0)
    mean_rewards = rewards.groupby([moves.state_id, moves.action_code]).mean().unstack()
    assert (
        result.greedy_action == moves.state_id.map(mean_rewards.idxmax(axis=1))
    ).all()
    assert (result.chosen_action == result.greedy_action)[~result.explored].all()
    assert abs((result.explored - result.epsilon).sum()) < 5 * np.sqrt(
        (result.epsilon * (1 - result.epsilon)).sum()
    )
    available_actions = mean_rewards.notna().loc[moves.state_id[result.explored]]
    expected = available_actions.div(available_actions.sum(axis=1), axis=0).sum()
    assert (
        abs(
            result.chosen_action[result.explored].value_counts().sort_index() - expected
        )
        < 5 * np.sqrt(expected)
    ).all()


@pytest.mark.job("recurrent_inference")
def test_recurrent_inference_matches_stepwise_reference(outcome, run, moves, table):
    tensors = {
        row.tensor_name: row.weights.astype(float).reshape(row.dims)
        for row in table("net_weights").itertuples()
    }

    def unroll_cell(cell: str, inputs: np.ndarray) -> list[np.ndarray]:
        def apply_gate(name: str, x: np.ndarray, h: np.ndarray) -> np.ndarray:
            preactivation = (
                x @ tensors[f"{cell}/{name}/wx"]
                + h @ tensors[f"{cell}/{name}/wh"]
                + tensors[f"{cell}/{name}/bias"]
            )
            return (
                np.tanh(preactivation)
                if name in "gh"
                else 1 / (1 + np.exp(-preactivation))
            )

        h, c, hidden_states = np.zeros(5), np.zeros(5), []
        for x in inputs:
            if cell == "lstm":
                c = apply_gate("f", x, h) * c + apply_gate("i", x, h) * apply_gate(
                    "g", x, h
                )
                h = apply_gate("o", x, h) * np.tanh(c)
            elif cell == "gru":
                h = h + apply_gate("z", x, h) * (
                    apply_gate("g", x, apply_gate("r", x, h) * h) - h
                )
            else:
                h = apply_gate("h", x, h)
            hidden_states.append(h)
        return hidden_states

    valid_steps = moves[
        [
            values is not None and len(values) == 4 and np.isfinite(values).all()
            for values in moves.gradient
        ]
    ]
    expected = [
        unroll_cell(cell, to_matrix(steps))
        for _, steps in valid_steps.groupby("episode_id").gradient
        for cell in ("basic", "gru", "lstm")
    ]
    summary = outcome("episode_id", "cell")
    assert summary.seq_length.tolist() == [len(states) for states in expected]
    assert_close(summary.final_state, [states[-1] for states in expected])
    assert_close(summary.mean_output, [np.mean(states, axis=0) for states in expected])
    assert_close(
        run(
            "recurrent_inference", "episode_id", "cell", "position", result="every_step"
        ).output,
        np.vstack(expected),
    )


@pytest.mark.job("frame_prepare")
def test_frames_are_downsampled_to_signed_greyscale(outcome, screens):
    prepared = outcome("game_id", "frame_no")
    channel_sums = np.array(
        [screen[1:176:2, ::2].sum(axis=2).ravel() for screen in screens.values()]
    )
    assert list(zip(prepared.game_id, prepared.frame_no)) == list(screens)
    assert_close(
        prepared.grey, np.where(channel_sums == 448, 0, channel_sums) // 3 - 128
    )


@pytest.mark.job("frame_stack")
def test_batch_and_streaming_frame_stacks_match(outcome, run, screens):
    stacks = outcome("game_id", "frame_no")
    assert len(stacks) == len(screens)
    for row in stacks.itertuples():
        frame_nos = [
            frame_no
            for game_id, frame_no in screens
            if game_id == row.game_id and frame_no <= row.frame_no
        ][-3:]
        grey_frames = [
            screens[row.game_id, frame_no][34:194:2, ::2].mean(axis=2).ravel() / 255
            for frame_no in reversed(frame_nos)
        ]
        assert row.frame_nos.tolist() == frame_nos
        assert_close(
            row.faded,
            np.max([frame * 0.5**age for age, frame in enumerate(grey_frames)], axis=0),
        )
    streamed = run("stream_frame_stack", "game_id")
    latest = stacks.groupby("game_id").tail(1)
    assert streamed.frame_nos.map(list).tolist() == latest.frame_nos.map(list).tolist()
    assert_close(streamed.faded, latest.faded)


def test_replay_buffer_retains_latest_steps(run, moves):
    buffer = run("stream_replay_buffer", "age_rank", capacity=700)
    latest = moves.sort_values(
        ["logged_at", *MOVE_KEY], ascending=False, ignore_index=True
    )[:700]
    passthrough_cols = [
        *MOVE_KEY,
        "state_id",
        "action_code",
        "reward",
        "next_state_id",
        "continues",
    ]
    assert (
        buffer[passthrough_cols].equals(latest[passthrough_cols])
        and buffer.in_sample.sum() == 50
    )


@pytest.mark.job("stream_record_minibatches")
def test_minibatches_contain_each_valid_record_exactly_once(outcome, run):
    batched = outcome("file_name", "line_no")
    valid = run("stream_record_ingest", "file_name", "line_no").query("is_valid")
    assert (
        batched.line_no.tolist() == valid.line_no.tolist()
        and batched.target.tolist() == valid.target.tolist()
    )
    assert sorted(2 * batched.batch_no + batched.slot) == list(
        range(len(valid))
    ) and set(batched.slot) == {0, 1}
    assert (batched.batch_no.diff() == 0).mean() < 0.05
